"""Streaming request counters, rates and latency from the access log, and running totals of scraped counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    window,
    zeroifnull,
)

from stayscore.functions.clock import day
from stayscore.functions.numeric import finite_or_null, is_finite
from stayscore.operators import instruments, series
from stayscore.operators.instruments import (
    LATENCY_QUANTILES,
    REQUEST_LABELS,
    REQUEST_SECONDS_EDGES,
)
from stayscore.operators.series import SERIES_KEY
from stayscore.session import materialize
from stayscore.sources.timed_table import HOUR
from stayscore.sources.workspace import Workspace
from stayscore.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from stayscore.streaming.totals import RunningTotals

_SERIES_HOUR_KEY = ("hour_start", *SERIES_KEY)
_COUNTER_TOTALS_SCHEMA = """
    instance_id bigint, metric string, label_set string,
    n_samples bigint, last_ts timestamp_ntz, last_value double, total_increase double, n_resets bigint"""


def stream_request_counters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain cumulative request counters by method, endpoint and status in ``request_counters``."""
    requests = trigger.read(spark, data_dir, "http_requests").select(
        "request_id", "ts", *REQUEST_LABELS, "duration_s"
    )
    counters = RunningTotals(
        "request_counters",
        labels=REQUEST_LABELS,
        aggregates={
            "n_requests": count("*"),
            "n_timed": count(finite_or_null("duration_s")),
            "sum_seconds": zeroifnull(F.sum(finite_or_null("duration_s"))),
            "last_ts": F.max("ts"),
        },
    )
    return counters.keep_up(requests, Workspace(spark, out_dir), trigger)


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``request_rates`` per status code over one-minute event-time windows that slide every 15 seconds."""
    requests = trigger.read(spark, data_dir, "http_requests").select(
        "request_id", "ts", "status"
    )
    rates = RunningTotals(
        "request_rates",
        window=window("ts", "1 minute", "15 seconds"),
        labels=["status"],
        aggregates={"n_requests": count("*")},
        derived={"per_second": col("n_requests") / 60},
    )
    return rates.keep_up(requests, Workspace(spark, out_dir), trigger)


def stream_endpoint_p95(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain five-minute p95 latency per endpoint in ``endpoint_p95``, estimated from fixed histogram buckets."""
    requests = trigger.read(spark, data_dir, "http_requests").select(
        "request_id", "ts", "endpoint", "duration_s"
    )
    bucket_counts = instruments.cumulative_counts("duration_s", REQUEST_SECONDS_EDGES)
    p95 = instruments.quantile_from_counts(
        col("counts"), REQUEST_SECONDS_EDGES, LATENCY_QUANTILES["p95"]
    )
    latencies = RunningTotals(
        "endpoint_p95",
        window=window("ts", "5 minutes"),
        labels=["endpoint"],
        aggregates={"n_requests": count("*"), "counts": bucket_counts},
        derived={"p95": p95},
    )
    result = latencies.keep_up(
        requests.filter(is_finite("duration_s")), Workspace(spark, out_dir), trigger
    )
    return result.drop("counts")


def stream_counter_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a running total per scraped counter in ``counter_totals``, handling restarts and late samples.

    A late sample changes the adjacent increases, so ``counter_hours`` stores each series' samples and
    their summary by hour, and each series' total stores one summary per day. A batch merges its samples
    into the affected hours, recomputes those days, then rolls up the days of the affected series. It reads
    no hourly rows from other days. The merge is idempotent.
    """
    workspace = Workspace(spark, out_dir)
    hourly_table = workspace.timed_table("counter_hours", "hour_start", HOUR)
    totals_table = workspace.table("counter_totals")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        hourly_samples = series.group_samples_by_hour(batch_df)
        if hourly_table.exists():
            hourly_samples = materialize(hourly_samples)
            stored_samples = hourly_table.matching(
                hourly_samples, _SERIES_HOUR_KEY
            ).select(*_SERIES_HOUR_KEY, col("samples").alias("stored"))
            merged_samples = coalesce(
                sort_array(array_union("stored", "samples")), "samples"
            )
            hourly_samples = (
                hourly_samples.join(stored_samples, list(_SERIES_HOUR_KEY), "left")
                .withColumn("samples", merged_samples)
                .drop("stored")
            )
        updated_hours = hourly_table.upsert(
            series.with_hour_summary(hourly_samples), _SERIES_HOUR_KEY
        )
        same_day_hours = hourly_table.on_days_of(updated_hours).join(
            updated_hours.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "semi"
        )
        daily_summaries = series.merge_summaries(
            same_day_hours.withColumn("date", day("hour_start")), ["date"]
        )
        if totals_table.exists():
            daily_summaries = materialize(daily_summaries)
            stored_summaries = totals_table.matching(
                daily_summaries, SERIES_KEY
            ).select(*SERIES_KEY, inline("days"))
            daily_summaries = daily_summaries.unionByName(
                stored_summaries.join(daily_summaries, [*SERIES_KEY, "date"], "anti")
            )
        summary = struct(
            *[name for name in daily_summaries.columns if name not in SERIES_KEY]
        )
        totals_table.upsert(
            series.merge_summaries(
                daily_summaries.withColumn("day", summary), days=collect_list("day")
            ),
            SERIES_KEY,
        )

    counters = trigger.read(spark, data_dir, "metric_samples").filter(
        col("metric").endswith("_total")
    )
    run_stream(counters, "counter_totals", workspace, trigger, process_batch)
    result = totals_table.read(or_empty=_COUNTER_TOTALS_SCHEMA).withColumnRenamed(
        "increase", "total_increase"
    )
    return result.select(
        *SERIES_KEY, "n_samples", "last_ts", "last_value", "total_increase", "n_resets"
    )
