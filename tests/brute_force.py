"""Naive row-by-row reference implementations of the library's logic."""

import json
import math
import re
import sys
from collections import Counter
from itertools import combinations

import numpy as np

from stayscore.schema import FEATURES, FIELDS, RAW_FEATURES
from tests.support import table_rows


def is_finite(value):
    return value is not None and abs(value) <= sys.float_info.max


def round_half_even(value, decimals):
    return float(np.rint(value * 10.0**decimals)) / 10.0**decimals


def parse_finite_double(text):
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def format_decimal(number):
    return np.format_float_positional(number + 0.0, trim="-")


def is_number(value):
    return type(value) in (int, float)


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def deduplicate(rows, key):
    return list({row[key]: row for row in rows}.values())


def in_range(field, value):
    if not is_finite(value):
        return False
    return (
        field.low <= value <= field.high
        if field.ends_allowed
        else field.low < value < field.high
    )


def derived(row):
    return row | {
        "senior_citizen": int(row["age"] >= 65),
        "total_charges": round_half_even(
            row["tenure_months"] * row["monthly_charges"], 2
        ),
        "ticket_rate": round_half_even(
            row["num_tickets"] / max(row["tenure_months"], 1) * 12, 4
        ),
    }


def valid_customers(folder):
    rows = table_rows(folder, "subscribers")
    return [
        derived(row)
        for row in rows
        if all(in_range(field, row[field.name]) for field in FIELDS)
    ]


def live_inputs(folder):
    calls = deduplicate(table_rows(folder, "prediction_log"), "request_id")
    valid_calls = [
        call
        for call in calls
        if call["inputs"] and all(map(is_finite, call["inputs"].values()))
    ]
    return [
        derived(call["inputs"]) | {"date": call["ts"].date()} for call in valid_calls
    ]


def f1(labels, probabilities):
    labels = np.array(labels) == 1
    predictions = np.array(probabilities) > 0.5
    return (
        2
        * int((labels & predictions).sum())
        / max(int(labels.sum() + predictions.sum()), 1)
    )


def roc_auc(labels, probabilities):
    labels = np.array(labels) == 1
    probabilities = np.array(probabilities)
    return float(
        (np.sign(probabilities[labels, None] - probabilities[~labels]) + 1).mean() / 2
    )


def assert_near_rank(estimate, quantile, values):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + 0.001) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.001) * len(values) - 1
    )


class ReferenceModel:
    """Evaluates a data directory's serving model by traversing each tree."""

    def __init__(self, folder):
        (self.record,) = table_rows(folder, "serving_model")
        self.means = self.record["feature_means"]
        self.trees = {}
        for node in sorted(self.record["nodes"], key=lambda node: node["tree"]):
            self.trees.setdefault(node["tree"], {})[node["node"]] = node

    def expected(self, tree, row, known=FEATURES, node_id=0):
        node = tree[node_id]
        if node["feature"] is None:
            return node["leaf_value"]
        children = node["left_node"], node["right_node"]
        if node["feature"] in known:
            return self.expected(
                tree, row, known, children[row[node["feature"]] > node["threshold"]]
            )
        weighted_sum = sum(
            tree[child]["cover"] * self.expected(tree, row, known, child)
            for child in children
        )
        return weighted_sum / sum(tree[child]["cover"] for child in children)

    def log_odds(self, row, known=FEATURES):
        return self.record["base_score"] + sum(
            self.expected(tree, row, known) for tree in self.trees.values()
        )

    def probability(self, row):
        return 1 / (1 + math.exp(-self.log_odds(row)))

    def contributions(self, raw_row):
        baseline = self.probability(derived(raw_row))
        deltas = {
            name: baseline
            - self.probability(derived(raw_row | {name: self.means[name]}))
            for name in RAW_FEATURES
        }
        significant = [
            {
                "feature": name,
                "value": float(raw_row[name]),
                "contribution": round_half_even(delta, 4),
            }
            for name, delta in deltas.items()
            if abs(delta) > 0.003
        ]
        return sorted(significant, key=lambda entry: -abs(entry["contribution"]))[:8]

    def shapley(self, row):
        """Compute exact Shapley values by enumerating all subsets of the features each tree uses."""
        values = Counter()
        for tree in self.trees.values():
            tree_features = {node["feature"] for node in tree.values()} - {None}
            subsets = [
                frozenset(subset)
                for size in range(len(tree_features) + 1)
                for subset in combinations(tree_features, size)
            ]
            expectations = {
                subset: self.expected(tree, row, subset) for subset in subsets
            }
            for subset in subsets:
                for name in tree_features - subset:
                    marginal_contribution = (
                        expectations[subset | {name}] - expectations[subset]
                    )
                    values[name] += marginal_contribution / (
                        len(tree_features)
                        * math.comb(len(tree_features) - 1, len(subset))
                    )
        return {name: float(values[name]) for name in FEATURES}
