"""Applying boosted trees to DataFrames. The model travels with the task, so scoring needs no shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

import stayscore.model
from stayscore.model.trees import Trees, sigmoid
from stayscore.operators.classification import LOSS_EPSILON, f1_score
from stayscore.schema import DECISION_THRESHOLD, FEATURES
from stayscore.session import get_shuffle_partitions

# Task code is sent along with each task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(stayscore.model)

_ROWS_PER_SHUFFLE_BLOCK = 4_096
_SHUFFLES = 3


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Arrow columns as a matrix with one row per column."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


def apply_batch_udf(
    compute: Callable[[np.ndarray], np.ndarray],
    inputs: Sequence[Column | str],
    result_type: str,
) -> Column:
    """A column computed batch by batch: a 'double' from a vector, an 'array<double>' from a matrix."""

    def apply_model(*columns: pa.Array) -> pa.Array:
        result = compute(as_matrix(columns))
        if result.ndim == 1:
            return pa.array(result)
        return pa.ListArray.from_arrays(
            np.arange(0, result.size + 1, len(result), dtype=np.int32), result.T.ravel()
        )

    return apply_model_udf(apply_model, result_type, inputs)


def apply_model_udf(
    compute: Callable[..., pa.Array], result_type: str, inputs: Sequence[Column | str]
) -> Column:
    """A call of a function over Arrow arrays, marked so that the optimizer does not repeat it inside filters."""
    return arrow_udf(compute, result_type).asNondeterministic()(*inputs)


def with_probability(features: DataFrame, trees: Trees) -> DataFrame:
    """Add the ``probability`` of churn to rows that hold the 16 features."""
    return features.withColumn(
        "probability", apply_batch_udf(trees.probability, FEATURES, "double")
    )


def _confusion_counts(probability: np.ndarray, churned: np.ndarray) -> list[int]:
    """tp, fp and fn."""
    flagged = probability > DECISION_THRESHOLD
    return [
        np.count_nonzero(cell)
        for cell in (flagged & churned, flagged & ~churned, ~flagged & churned)
    ]


def _summed_f1(prefix: str = "") -> Column:
    return f1_score(*[F.sum(prefix + name) for name in ("tp", "fp", "fn")])


def metrics_by_tree_count(labelled: DataFrame, trees: Trees) -> DataFrame:
    """``log_loss`` and ``f1`` after each number of trees from 0. Each batch leaves one row of sums per tree."""
    names = ["n_trees", "n", "loss", "tp", "fp", "fn"]

    def sums_by_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            batch = as_matrix(rows.columns[:-1])
            churned = rows["churn"].to_numpy() == 1
            sums = []
            for log_odds in accumulate(
                trees.leaf_values(batch),
                initial=np.full(len(churned), trees.base_score),
            ):
                probability = sigmoid(log_odds)
                loss = -np.log(
                    np.maximum(
                        np.where(churned, probability, 1 - probability), LOSS_EPSILON
                    )
                ).sum()
                sums.append(
                    [
                        len(sums),
                        len(churned),
                        loss,
                        *_confusion_counts(probability, churned),
                    ]
                )
            yield pa.record_batch(list(np.array(sums).T), names=names)

    return (
        labelled.select(*FEATURES, "churn")
        .mapInArrow(sums_by_tree, ", ".join(f"{name} double" for name in names))
        .groupBy(col("n_trees").cast("int").alias("n_trees"))
        .agg((F.sum("loss") / F.sum("n")).alias("log_loss"), _summed_f1().alias("f1"))
    )


def permutation_importance(labelled: DataFrame, trees: Trees, seed: int) -> DataFrame:
    """Per feature: the model's F1, and how much of it is lost when the feature's values are permuted.

    Customers are hashed into blocks of a few thousand and permuted within them. Since the blocks
    are random, each customer still receives the value of any customer with equal chance, and one
    shuffle serves all features.
    """
    counts = ["n_rows", "tp", "fp", "fn", "shuffled_tp", "shuffled_fp", "shuffled_fn"]

    def shuffle_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("customer_id")
        batch = as_matrix(block.select(FEATURES).columns)
        churned = block["churn"].to_numpy() == 1
        generator = np.random.default_rng([abs(seed), block["block"][0].as_py()])
        baseline = _confusion_counts(trees.probability(batch), churned)
        rows = []
        for index in range(len(FEATURES)):
            altered = np.tile(batch, _SHUFFLES)
            altered[index] = np.concatenate(
                [generator.permutation(batch[index]) for _ in range(_SHUFFLES)]
            )
            rows.append(
                [
                    len(churned),
                    *baseline,
                    *_confusion_counts(
                        trees.probability(altered), np.tile(churned, _SHUFFLES)
                    ),
                ]
            )
        return pa.table(
            [pa.array(FEATURES), *np.array(rows).T], names=["feature", *counts]
        )

    n_blocks = max(math.ceil(labelled.count() / _ROWS_PER_SHUFFLE_BLOCK), 1)
    tasks = min(n_blocks, get_shuffle_partitions(labelled.sparkSession))
    return (
        labelled.withColumn(
            "block", pmod(xxhash64(lit(seed), "customer_id"), lit(n_blocks))
        )
        .repartition(tasks, "block")
        .groupBy("block")
        .applyInArrow(
            shuffle_block,
            "feature string, " + ", ".join(f"{name} bigint" for name in counts),
        )
        .groupBy("feature")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _summed_f1().alias("baseline_f1"),
            (_summed_f1() - _summed_f1("shuffled_")).alias("f1_drop"),
        )
    )
