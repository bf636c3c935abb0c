"""Aggregate expressions for the service's counters and histograms, shared by the batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    inline,
    lit,
    when,
    zeroifnull,
)

from stayscore.functions.numeric import finite_or_null
from stayscore.functions.structs import explode_records, record
from stayscore.operators.series import interpolate

# Upper bucket edges of the service's histograms; each also has a final +Inf bucket.
REQUEST_SECONDS_EDGES = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5)
MODEL_SECONDS_EDGES = (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5)
INPUT_EDGES = {
    "age": range(20, 71, 5),
    "tenure_months": range(6, 61, 6),
    "monthly_charges": range(20, 101, 10),
    "num_tickets": range(9),
}
REQUEST_LABELS = ("method", "endpoint", "status")
COUNTED_CATEGORICAL_FEATURES = ("contract_type", "internet_service")
LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Published metric name for each outcome count.
OUTCOME_METRICS = {
    "predictions": "predict_total",
    "churn": "predict_churn_total",
    "no_churn": "predict_no_churn_total",
    "errors": "predict_errors_total",
}


def outcome_counts() -> dict[str, Column]:
    """Return aggregates that count logged calls by outcome. A null prediction counts as an error."""
    prediction = col("prediction")
    return {
        "predictions": count(prediction),
        "churn": count_if(prediction == 1),
        "no_churn": count_if(prediction != 1),
        "errors": count_if(prediction.isNull()),
    }


def probability_summary() -> dict[str, Column]:
    """Return count and sum aggregates over ``of_successes("probability")``."""
    return {
        "probability_count": count("probability"),
        "probability_sum": zeroifnull(F.sum("probability")),
    }


def of_successes(name: str) -> Column:
    """Return the column's value if it is finite and the call succeeded, otherwise null."""
    return when(col("prediction").isNotNull(), finite_or_null(name)).alias(name)


def cumulative_counts(name: str, edges: Sequence[float]) -> Column:
    """Aggregate a column into an array with the count of values <= each edge, followed by the non-null count."""
    return array(*[count_if(col(name) <= edge) for edge in edges], count(name))


def edge_labels(edges: Sequence[float]) -> Column:
    """Return the buckets' ``le`` labels as an array."""
    return lit([*map(str, edges), "+Inf"])


def explode_buckets(labels: Column, counts: Column) -> Column:
    """Explode a histogram into one row per bucket, with its string label ``le`` and cumulative ``n_at_most``."""
    return inline(arrays_zip(labels, counts)).alias("le", "n_at_most")


def quantile_from_counts(
    counts: Column, edges: Sequence[float], quantile: float
) -> Column:
    """Estimate a quantile from non-empty ``cumulative_counts``, capped at the last finite edge."""
    rank = quantile * counts[len(edges)]
    points = [
        (lit(0.0), lit(0)),
        *[(lit(edge), counts[index]) for index, edge in enumerate(edges)],
    ]
    estimates = [
        when(upper[1] >= rank, interpolate(rank, lower, upper))
        for lower, upper in zip(points, points[1:])
    ]
    return coalesce(*estimates, lit(edges[-1]))


def observed_inputs() -> list[Column]:
    """Return the numeric inputs of a logged call, replacing non-finite values with null."""
    return [finite_or_null(f"inputs.{name}").alias(name) for name in INPUT_EDGES]


def input_histograms() -> dict[str, Column]:
    """Return a ``cumulative_counts`` aggregate for each column of ``observed_inputs``."""
    return {name: cumulative_counts(name, edges) for name, edges in INPUT_EDGES.items()}


def explode_input_buckets(histograms_df: DataFrame, *keys: str) -> DataFrame:
    """Explode ``input_histograms`` into one row per feature and bucket, skipping features with no observations."""
    features = explode_records(
        record(feature=name, labels=edge_labels(edges), counts=col(name))
        for name, edges in INPUT_EDGES.items()
    )
    observed_df = histograms_df.select(*keys, features).filter(
        element_at("counts", -1) > 0
    )
    return observed_df.select(
        *keys, "feature", explode_buckets(col("labels"), col("counts"))
    )
