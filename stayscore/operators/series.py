"""Counter arithmetic on scraped time series: increases, sliding window sums and histogram quantiles.

No step processes an entire series in one task. Series are partitioned by time, and only boundary
values are passed from one partition to the next.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    ceil,
    col,
    collect_set,
    element_at,
    explode,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    window,
    zeroifnull,
)

from stayscore.functions.clock import epoch_seconds, from_epoch_seconds
from stayscore.functions.metric_text import bucket_upper_bound, label_value
from stayscore.functions.numeric import null_as_false, is_finite
from stayscore.functions.structs import alias_columns
from stayscore.operators.frames import with_column_evaluated_once

SERIES_KEY = ("instance_id", "metric", "label_set")
# Panels are evaluated at every multiple of the scrape interval.
STEP_SECONDS = 15
_STEPS_PER_BLOCK = 1_440


def group_samples_by_hour(samples_df: DataFrame) -> DataFrame:
    """Collect distinct finite samples per series and clock hour, sorted by time (at most 240 at the scrape interval).

    Duplicates are combined map-side, and the series key is shuffled once per hour instead of once per sample.
    """
    return (
        samples_df.filter(is_finite("value"))
        .withColumn("hour_start", window("ts", "1 hour")["start"])
        .groupBy(*SERIES_KEY, "hour_start")
        .agg(sort_array(collect_set(struct("ts", "value"))).alias("samples"))
    )


def rise(value: Column, previous: Column) -> Column:
    """Return the counter's increase, treating a decrease as a reset to 0."""
    return when(value < previous, value).otherwise(value - previous)


def _previous_hour(value: Column | str, within: Sequence[str] = ()) -> Column:
    """Return the column's value from the series' previous available hour. Expects one row per series and hour."""
    return lag(value).over(
        Window.partitionBy(*SERIES_KEY, *within).orderBy("hour_start")
    )


def _consecutive_pairs() -> Column:
    """Return an array of (ts, value, previous) for every sample in the hour except the first."""
    n_pairs = size("samples") - 1
    return arrays_zip(
        F.slice("samples.ts", 2, n_pairs).alias("ts"),
        F.slice("samples.value", 2, n_pairs).alias("value"),
        F.slice("samples.value", 1, n_pairs).alias("previous"),
    )


def with_hour_summary(hourly_df: DataFrame) -> DataFrame:
    """Add each hour's sample count, first and last values, increase and resets to ``group_samples_by_hour`` output."""

    def add_increase(acc: Column, pair: Column) -> Column:
        return acc + rise(pair["value"], pair["previous"])

    first = element_at("samples", 1)
    last = element_at("samples", -1)
    summary = {
        "n_samples": size("samples").cast("bigint"),
        "first_value": first["value"],
        "last_ts": last["ts"],
        "last_value": last["value"],
        "increase": aggregate("pairs", lit(0.0), add_increase),
        "n_resets": size(
            F.filter("pairs", lambda pair: pair["value"] < pair["previous"])
        ).cast("bigint"),
    }
    return (
        hourly_df.withColumn("pairs", _consecutive_pairs())
        .withColumns(summary)
        .drop("pairs")
    )


def with_boundary_increase(
    summaries_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the increase across each hour's start to ``with_hour_summary`` output; count all increases in ``n_rises``."""
    first = col("first_value")
    previous = col("previous")
    return summaries_df.withColumn(
        "previous", _previous_hour("last_value", within)
    ).withColumns(
        {
            "increase": col("increase") + zeroifnull(rise(first, previous)),
            "n_resets": col("n_resets") + null_as_false(first < previous).cast("int"),
            "n_rises": col("n_samples") - previous.isNull().cast("int"),
        }
    )


def merge_summaries(
    summaries_df: DataFrame, within: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Merge consecutive summaries into one summary of the same form per series and ``within`` group.

    Accepts the output of ``with_hour_summary`` or of this function. ``extra_aggs`` adds further named aggregates.
    """
    return (
        with_boundary_increase(summaries_df, within)
        .groupBy(*SERIES_KEY, *within)
        .agg(
            F.min("hour_start").alias("hour_start"),
            F.sum("n_samples").alias("n_samples"),
            min_by("first_value", "last_ts").alias("first_value"),
            F.max("last_ts").alias("last_ts"),
            max_by("last_value", "last_ts").alias("last_value"),
            F.sum("increase").alias("increase"),
            F.sum("n_resets").alias("n_resets"),
            *alias_columns(extra_aggs),
        )
    )


def explode_with_previous_value(hourly_df: DataFrame) -> DataFrame:
    """Explode hourly samples into one row each, with the ``previous`` value (null for a series' first sample)."""
    keys = [name for name in hourly_df.columns if name != "samples"]
    first = element_at("samples", 1)
    last = element_at("samples", -1)
    first_df = hourly_df.select(
        *keys,
        *alias_columns(
            {"ts": first["ts"], "value": first["value"], "previous": last["value"]}
        ),
    )
    remaining_df = hourly_df.select(*keys, inline(_consecutive_pairs()))
    return remaining_df.unionByName(
        first_df.withColumn("previous", _previous_hour("previous"))
    )


def compute_increases(samples_df: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Compute the increase (``rise``) at each sample after a series' first, extracting ``labels`` as columns."""
    return _increases_from_hourly(_hourly_samples_with_labels(samples_df, labels))


def compute_bucket_increases(
    samples_df: DataFrame, labels: Sequence[str] = ()
) -> DataFrame:
    """Compute increases for histogram buckets that have all ``labels`` and an ``le`` that parses as an ``edge``."""
    hourly_df = with_column_evaluated_once(
        _hourly_samples_with_labels(samples_df, ["le", *labels]),
        "edge",
        bucket_upper_bound(col("le")),
    )
    return _increases_from_hourly(hourly_df.dropna(subset=["edge", *labels]))


def _hourly_samples_with_labels(
    samples_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Group samples by hour, then extract labels once per series and hour rather than once per sample."""
    hourly_df = group_samples_by_hour(samples_df)
    for name in labels:
        hourly_df = with_column_evaluated_once(
            hourly_df, name, label_value(col("label_set"), name)
        )
    return hourly_df


def _increases_from_hourly(hourly_df: DataFrame) -> DataFrame:
    pairs_df = explode_with_previous_value(hourly_df).filter(
        col("previous").isNotNull()
    )
    return pairs_df.withColumn("rise", rise(col("value"), col("previous")))


def sliding_window_sums(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], seconds: int
) -> DataFrame:
    """Sum ``measures`` per key over the trailing ``seconds`` at each step (``eval_ts``), omitting empty windows.

    Rows are pre-aggregated by step. The window then slides within time blocks, and only steps near
    the end of a block are replicated into the next. Exploding each row into all of its windows would
    shuffle it up to 120 times.
    """
    window_steps = seconds // STEP_SECONDS
    block_steps = max(_STEPS_PER_BLOCK, window_steps)
    step = col("step")
    block = col("block")
    position = col("position")
    step_sums_df = df.groupBy(
        *keys, ceil(epoch_seconds("ts") / STEP_SECONDS).alias("step")
    ).agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    last_eval_step = step + window_steps - 1
    overlapping_blocks = sequence(
        floor(step / block_steps), floor(last_eval_step / block_steps)
    )
    blocks_df = step_sums_df.withColumn("block", explode(overlapping_blocks))

    block_window = Window.partitionBy(*keys, "block")
    fill_end = least(last_eval_step, lead(step).over(block_window.orderBy(step)) - 1)
    dense_df = blocks_df.withColumn("until", fill_end).withColumn(
        "position", explode(sequence(step, "until"))
    )
    trailing_window = block_window.orderBy(position).rangeBetween(1 - window_steps, 0)
    sums = {
        name: F.sum(when(position == step, col(name))).over(trailing_window)
        for name in measures
    }
    window_sums_df = dense_df.select(*keys, block, position, *alias_columns(sums))
    eval_ts = from_epoch_seconds(position * STEP_SECONDS).alias("eval_ts")
    return window_sums_df.filter(floor(position / block_steps) == block).select(
        *keys, eval_ts, *measures
    )


def histogram_quantiles(
    buckets_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each histogram's ``total`` and quantiles from bucket rows with ``le``, ``edge`` and cumulative ``count``.

    Counts are first made monotonic with a running maximum. Each quantile is interpolated within the
    first bucket that reaches its rank, and is capped at the last finite edge.
    """
    edge, count = col("edge"), col("count")
    edge_window = Window.partitionBy(*keys).orderBy("edge", "le")
    preceding_window = edge_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = edge_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bounds_df = buckets_df.withColumns(
        {
            "lower_edge": F.max(edge).over(preceding_window),
            "lower_count": zeroifnull(F.max(count).over(preceding_window)),
            "total": when(
                F.max(edge).over(full_window) == math.inf,
                F.max(count).over(full_window),
            ).otherwise(0.0),
        }
    )

    def estimate_quantile(quantile: float) -> Column:
        rank = quantile * col("total")
        lower_edge = col("lower_edge")
        lower_count = col("lower_count")
        interpolated = interpolate(
            rank, (zeroifnull(lower_edge), lower_count), (edge, count)
        )
        estimate = when(edge == math.inf, lower_edge).otherwise(interpolated)
        return F.max(when((lower_count < rank) & (count >= rank), estimate))

    estimates = {
        name: estimate_quantile(quantile) for name, quantile in quantiles.items()
    }
    return bounds_df.groupBy(*keys).agg(
        F.max("total").alias("total"), *alias_columns(estimates)
    )


def interpolate(
    rank: Column, lower: tuple[Column, Column], upper: tuple[Column, Column]
) -> Column:
    """Linearly interpolate the value at ``rank`` between two (edge, cumulative count) points."""
    (lower_edge, lower_count), (upper_edge, upper_count) = lower, upper
    return lower_edge + (upper_edge - lower_edge) * (rank - lower_count) / (
        upper_count - lower_count
    )
