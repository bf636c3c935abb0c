"""Common DataFrame transformations shared across jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    try_divide,
    xxhash64,
)

from stayscore.session import materialize

_PIECES_PER_GROUP = 1_024
_KEY_BUCKETS = 1_024
# Target rows per task for a large log, and the minimum rows per task that justify using another core.
REQUESTS_PER_TASK = 200_000
_BUSY_TASK_REQUESTS = 25_000


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    With a plain projection, the optimizer would inline the expression into every filter that
    references it. Wrapping it in a generator blocks predicate pushdown.
    """
    return df.select("*", explode(array(expr)).alias(name))


def once_per_request(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns and deduplicate requests. Duplicates are exact, so they are combined map-side."""
    return log.select("request_id", *columns).distinct()


def key_bucket(*key: str) -> Column:
    """Hash the key into a fixed number of buckets. Bucket counts reveal hot keys without shuffling the keys."""
    return pmod(xxhash64(*key), lit(_KEY_BUCKETS))


def deduplicate_hot_keys(
    df: DataFrame,
    bucket: Column,
    counts: Mapping[int, int],
    skew_threshold: int,
    subset: list[str] | None = None,
) -> DataFrame:
    """Deduplicate rows in skewed buckets, since a repartition would send all duplicates of a row to one task.

    ``counts`` holds the row count per ``key_bucket``. Only buckets more than ``skew_threshold`` rows above the mean
    are shuffled, and usually there are none. Duplicates are identified by the ``subset`` columns (default: all).
    """
    mean = sum(counts.values()) / _KEY_BUCKETS
    if not (
        hot_buckets := [
            bucket_id
            for bucket_id, count in counts.items()
            if count > mean + skew_threshold
        ]
    ):
        return df
    return df.filter(~bucket.isin(hot_buckets)).union(
        df.filter(bucket.isin(hot_buckets)).dropDuplicates(subset)
    )


def prepare_requests_with_count(log: DataFrame) -> tuple[DataFrame, int]:
    """Return the log after ``deduplicate_hot_keys``, along with its original row count."""
    bucket = key_bucket("request_id")
    counts = dict(log.groupBy(bucket).count().collect())
    return deduplicate_hot_keys(log, bucket, counts, REQUESTS_PER_TASK), sum(
        counts.values()
    )


def repartition_requests_by_range(
    log: DataFrame, n_rows: int, key: Column | str
) -> DataFrame:
    """Range-partition the log from ``prepare_requests_with_count``, colocating duplicates and splitting hot keys."""
    min_partitions = min(
        log.sparkSession.sparkContext.defaultParallelism, n_rows // _BUSY_TASK_REQUESTS
    )
    return log.repartitionByRange(
        max(math.ceil(n_rows / REQUESTS_PER_TASK), min_partitions, 1), key, "request_id"
    )


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    **aggs: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add a group-level sum, minimum or maximum to each row, specified as ``name=(F.sum, column)``.

    A window or plain join would send an entire group to one task. Instead, groups are salted with a
    hash of ``salt_cols``, and only the partial aggregates are combined.
    """
    join_keys = [*group_cols, "_salt"]
    group_window = Window.partitionBy(*group_cols)
    salted_df = materialize(
        df.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(_PIECES_PER_GROUP)))
    )
    partial_df = salted_df.groupBy(*join_keys).agg(
        *[fn(column).alias(name) for name, (fn, column) in aggs.items()]
    )
    totals_df = partial_df.withColumns(
        {name: fn(name).over(group_window) for name, (fn, _) in aggs.items()}
    )
    return salted_df.join(totals_df, join_keys).select(*df.columns, *aggs)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_cols: Sequence[str], how: str
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that has one row per key and may be too large to broadcast.

    The join key is salted with a hash of ``salt_cols``, and each lookup row is replicated for every salt of its key.
    """
    salted_df = materialize(
        df.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(_PIECES_PER_GROUP)))
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def with_share(
    counts: DataFrame, group_cols: Sequence[str], count: str, name: str
) -> DataFrame:
    """Add each count's share of its group total. All other columns must be the grouping keys of the counts."""
    keys = [column for column in counts.columns if column != count]
    totals_df = with_group_totals(counts, group_cols, keys, _total=(F.sum, count))
    return totals_df.select(*counts.columns, try_divide(count, "_total").alias(name))


def rank_by_importance(features: DataFrame, importance_col: str) -> DataFrame:
    """Add a 1-based ``position`` by descending importance, breaking ties by name. Expects one row per feature."""
    return features.withColumn(
        "position", row_number().over(Window.orderBy(desc(importance_col), "feature"))
    )
