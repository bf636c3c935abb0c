"""Convert per-instance aggregates to Prometheus exposition samples: instance_id, metric, label_set and value."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    inline,
    lit,
    size,
    when,
    zeroifnull,
    zip_with,
)

from stayscore.functions.metric_text import (
    bucket_upper_bound,
    metric_family,
    label_set_text,
    label_value,
    without_label,
)
from stayscore.functions.structs import record
from stayscore.operators.instruments import cumulative_counts, edge_labels


class Distribution(NamedTuple):
    """A metric over a column's values: a histogram with the given bucket edges, or a summary if there are none."""

    metric: str
    column: str
    edges: Sequence[float] = ()


def exposition_sort_keys() -> list[Column]:
    """Return keys that sort samples by family and series, then buckets by numeric upper bound with +Inf last."""
    metric = col("metric")
    label_set = col("label_set")
    return [
        metric_family(metric),
        without_label(label_set, "le"),
        metric,
        bucket_upper_bound(label_value(label_set, "le")),
    ]


def counter_samples(
    counts: DataFrame, metric: str, labels: Sequence[str], count_col: str
) -> DataFrame:
    """Build a counter sample for each row, dropping rows with a null label."""
    return counts.dropna(subset=list(labels)).select(
        "instance_id",
        lit(metric).alias("metric"),
        label_set_text({name: col(name) for name in labels}).alias("label_set"),
        col(count_col).alias("value"),
    )


def distribution_samples(
    df: DataFrame, distributions: Sequence[Distribution], labels: Sequence[str] = ()
) -> DataFrame:
    """Build the ``_bucket``, ``_sum`` and ``_count`` samples of each distribution's non-null values in one pass."""
    base_labels = {name: col(name) for name in labels}

    def aggregate_distribution(
        metric: str, column: str, edges: Sequence[float]
    ) -> Column:
        counts = cumulative_counts(column, edges)
        total = zeroifnull(F.sum(column))
        return record(
            family=metric,
            edges=edge_labels([float(edge) for edge in edges]),
            counts=counts,
            total=total,
        )

    def build_sample(suffix: str, value: Column, **extra_labels: Column) -> Column:
        label_set = label_set_text(base_labels | extra_labels)
        return record(
            metric=concat("family", lit(suffix)),
            label_set=label_set,
            value=value.cast("double"),
        )

    buckets = zip_with(
        "edges", "counts", lambda edge, count: build_sample("_bucket", count, le=edge)
    )
    summary = array(
        build_sample("_sum", col("total")),
        build_sample("_count", element_at("counts", -1)),
    )
    return (
        df.groupBy("instance_id", *labels)
        .agg(
            array(
                *[
                    aggregate_distribution(*distribution)
                    for distribution in distributions
                ]
            ).alias("families")
        )
        .select("instance_id", *labels, inline("families"))
        .select(
            "instance_id",
            inline(
                when(size("edges") > 1, concat(buckets, summary)).otherwise(summary)
            ),
        )
    )
