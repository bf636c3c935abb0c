"""Vectorized batch inference for boosted trees inside Spark tasks.

A batch is a matrix with one row per feature, in ``FEATURES`` order, and one column per customer.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

from stayscore.schema import FEATURES, RAW_FEATURES, SENIOR_AGE

# Customers per chunk, sized so their bitsets stay in the CPU cache while being intersected.
_ROWS_IN_CACHE = 256


class Node(NamedTuple):
    """A split (values <= threshold go left), or a leaf if ``feature`` is None. ``cover`` is the training row count."""

    tree: int
    node: int
    feature: str | None
    threshold: float | None
    left_node: int | None
    right_node: int | None
    leaf_value: float | None
    cover: int


class _Span(NamedTuple):
    """One feature's interval ``low < x <= high`` on the path to a leaf, and the fraction of cover it retains."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


class _Leaf(NamedTuple):
    value: float
    spans: dict[int, _Span]


def with_derived(raw: np.ndarray) -> np.ndarray:
    """Extend the 13 raw features to all 16. NumPy equivalent of the Spark version, for inputs modified in a task."""
    features = dict(zip(RAW_FEATURES, raw, strict=True))
    with np.errstate(over="ignore"):
        total_charges = (
            np.rint(features["tenure_months"] * features["monthly_charges"] * 1e2) / 1e2
        )
        ticket_rate = (
            np.rint(
                features["num_tickets"]
                / np.maximum(features["tenure_months"], 1)
                * 12
                * 1e4
            )
            / 1e4
        )
    return np.vstack([raw, features["age"] >= SENIOR_AGE, total_charges, ticket_rate])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


@dataclass(frozen=True)
class Trees:
    """A tree ensemble whose leaf values sum to log-odds, with the feature scaling its thresholds assume."""

    nodes: Sequence[Node]
    base_score: float = 0.0
    scaling: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def first(self, n_trees: int) -> Trees:
        """Return the model truncated to its first ``n_trees`` trees."""
        tree_ids = set(sorted({node.tree for node in self.nodes})[:n_trees])
        return replace(
            self, nodes=[node for node in self.nodes if node.tree in tree_ids]
        )

    def probability(self, batch: np.ndarray) -> np.ndarray:
        """Predict each customer's churn probability."""
        return sigmoid(
            sum(self.leaf_values(batch), np.full(batch.shape[1], self.base_score))
        )

    def leaf_values(self, batch: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the value of each customer's exit leaf.

        Each feature value selects a bitset of reachable leaves. Intersecting the bitsets of all features
        gives one exit leaf per tree (Lucchese et al., QuickScorer, 2015).
        """
        edges, leaf_masks, value_tables = self._bit_tables
        bin_indices = [
            np.searchsorted(cuts, column)
            for cuts, column in zip(edges, self._prepared(batch), strict=True)
        ]
        exit_leaves = np.empty((leaf_masks[0].shape[1], batch.shape[1]), np.uint8)
        for start in range(0, batch.shape[1], _ROWS_IN_CACHE):
            chunk = slice(start, start + _ROWS_IN_CACHE)
            bitsets = (
                table.take(bins[chunk], axis=0)
                for table, bins in zip(leaf_masks, bin_indices, strict=True)
            )
            exit_leaves[:, chunk] = reduce(operator.iand, bitsets).T
        leaf_bytes = iter(exit_leaves)
        for first, *rest in value_tables:
            yield sum(
                (table.take(next(leaf_bytes)) for table in rest),
                first.take(next(leaf_bytes)),
            )

    @property
    def expected_log_odds(self) -> float:
        """The expected model output in log-odds, with each leaf weighted by its fraction of the training rows."""
        leaves = (leaf for tree in self._leaves() for leaf in tree)
        weighted = (
            leaf.value * math.prod(span.share for span in leaf.spans.values())
            for leaf in leaves
        )
        return self.base_score + sum(weighted)

    def shapley(self, batch: np.ndarray) -> np.ndarray:
        """Compute exact Shapley values in log-odds. An absent feature follows both branches, weighted by cover.

        Shapley values are additive over leaves. A leaf's contribution depends only on which of its few
        intervals contain the customer's values, so it is looked up by that bitmask.
        """
        columns = self._prepared(batch)
        shap_values = np.zeros(batch.shape)
        for leaf, table in self._shapley_tables:
            bitmask = np.zeros(batch.shape[1], np.uint16)
            for feature, span in leaf.spans.items():
                bitmask += bitmask + (
                    (columns[feature] > span.low) & (columns[feature] <= span.high)
                )
            for feature, contribution in zip(
                leaf.spans, table.take(bitmask, axis=1), strict=True
            ):
                shap_values[feature] += contribution
        return shap_values

    def _prepared(self, batch: np.ndarray) -> np.ndarray:
        columns = np.array(batch, dtype=float)
        for name, (mean, stddev) in self.scaling.items():
            index = FEATURES.index(name)
            columns[index] = (columns[index] - mean) / stddev if stddev else 0.0
        return np.maximum(columns, np.finfo(float).min, out=columns)

    def _leaves(self) -> list[list[_Leaf]]:
        trees = defaultdict(dict)
        for node in self.nodes:
            trees[node.tree][node.node] = node

        def collect_leaves(
            tree: dict[int, Node], node: Node, spans: dict[int, _Span]
        ) -> list[_Leaf]:
            if node.feature is None:
                return [_Leaf(node.leaf_value, spans)]
            index = FEATURES.index(node.feature)
            left = tree[node.left_node]
            right = tree[node.right_node]
            low, high, share = spans.get(index, _Span())
            share_per_row = share / (left.cover + right.cover)
            below = _Span(low, min(high, node.threshold), share_per_row * left.cover)
            above = _Span(max(low, node.threshold), high, share_per_row * right.cover)
            return collect_leaves(tree, left, spans | {index: below}) + collect_leaves(
                tree, right, spans | {index: above}
            )

        return [collect_leaves(tree, tree[0], {}) for _, tree in sorted(trees.items())]

    @cached_property
    def _bit_tables(
        self,
    ) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Lookup tables: bin edges and reachable-leaf bitsets per feature, and leaf values by byte per tree."""
        unreachable = _Leaf(0.0, {0: _Span(low=math.inf)})
        trees = [
            leaves + [unreachable] * (-len(leaves) % 8) for leaves in self._leaves()
        ]
        leaves = [leaf for tree in trees for leaf in tree]
        low, high = (
            np.full((len(FEATURES), len(leaves)), bound) for bound in (-np.inf, np.inf)
        )
        for leaf_index, leaf in enumerate(leaves):
            for feature, span in leaf.spans.items():
                low[feature, leaf_index], high[feature, leaf_index] = (
                    span.low,
                    span.high,
                )
        edges = [np.union1d(highs, [np.inf]) for highs in high]
        leaf_masks = [
            np.packbits((lows < edge[:, None]) & (edge[:, None] <= highs), axis=1)
            for lows, highs, edge in zip(low, high, edges, strict=True)
        ]
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[None, :], axis=0)
        return (
            edges,
            leaf_masks,
            [
                np.reshape([leaf.value for leaf in tree], (-1, 8)) @ bits
                for tree in trees
            ],
        )

    @cached_property
    def _shapley_tables(self) -> list[tuple[_Leaf, np.ndarray]]:
        return [
            (leaf, _leaf_shapley(leaf))
            for tree in self._leaves()
            for leaf in tree
            if leaf.spans
        ]


def _leaf_shapley(leaf: _Leaf) -> np.ndarray:
    """Build a leaf's Shapley value table, with a row per feature and a column per bitmask of matching intervals.

    Each value is the marginal contribution integrated over the probability that each other feature is present
    (Owen, 1972). That contribution is a polynomial, which Gaussian quadrature integrates exactly.
    """
    n_features = len(leaf.spans)
    shares = np.array([[span.share] for span in leaf.spans.values()])
    gains = (
        (np.arange(2**n_features) >> np.arange(n_features)[::-1, None]) & 1
    ) - shares
    factors = shares + gains * _CHANCES[:, None, None]
    return (
        leaf.value
        * gains
        * np.tensordot(_WEIGHTS, factors.prod(axis=1, keepdims=True) / factors, axes=1)
    )


_CHANCES, _WEIGHTS = (
    np.polynomial.legendre.leggauss(len(FEATURES) // 2) + np.array([[1], [0]])
) / 2
