"""Streaming jobs that score requests and compute alerts, input histograms and drift from the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, size, sort_array, try_divide, when

from stayscore.functions.clock import day
from stayscore.functions.presentation import alert_levels, top_feature
from stayscore.model.saved import serving_model
from stayscore.operators import drift, instruments
from stayscore.operators.features import (
    select_complete_inputs,
    value_counts,
    with_derived,
)
from stayscore.plans.scoring import log_requests
from stayscore.schema import FEATURES
from stayscore.session import materialize
from stayscore.sources.datasets import read_valid_features
from stayscore.sources.workspace import Workspace
from stayscore.streaming.arrivals import run_deduplicated_stream
from stayscore.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from stayscore.streaming.totals import RunningTotals, merge_batch

_DAILY_DRIFT_SCHEMA = "request_date date, n_current bigint, drifted_features array<string>, max_score double, retrain boolean"


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score and explain incoming requests, writing to ``inference_log`` and ``rejected_requests``.

    Requests are deduplicated against those two tables, so duplicates and replayed batches add no rows.
    """
    out = Workspace(spark, out_dir)
    model = serving_model(spark, data_dir)
    requests = trigger.read(spark, data_dir, "scoring_requests")
    log_table = out.table("inference_log")
    cores = spark.sparkContext.defaultParallelism

    def score_batch(batch: DataFrame, _batch_id: int) -> None:
        # A batch is often a single file, so repartition to avoid parsing it on one core.
        log_requests(
            (
                batch.repartition(cores)
                if 2 * batch.rdd.getNumPartitions() < cores
                else batch
            ),
            model,
            out,
        )

    run_stream(requests, "inference_log", out, trigger, score_batch)
    if not log_table.exists():
        log_requests(spark.createDataFrame([], requests.schema), model, out)
    return log_table.read().select(
        "scoring_id",
        "ts",
        "model_version",
        "derived.*",
        col("outputs.churn_probability").alias("probability"),
        col("outputs.churn_prediction").alias("prediction"),
        size("contributions").alias("n_contributions"),
        top_feature("contributions").alias("top_feature"),
    )


def stream_prediction_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain five-minute error rate, churn rate, average probability and alert levels in ``prediction_alerts``."""
    log_df = trigger.read(spark, data_dir, "prediction_log")
    requests = log_df.select(
        "request_id", "ts", "prediction", instruments.of_successes("probability")
    )
    error_pct, churn_pct = (
        try_divide(100 * col(name), "predictions") for name in ("errors", "churn")
    )
    derived_cols = {
        "error_pct": error_pct,
        "churn_pct": churn_pct,
        "avg_probability": try_divide("probability_sum", "probability_count"),
        **alert_levels(error_pct, churn_pct),
    }
    alerts = RunningTotals(
        "prediction_alerts",
        window=F.window("ts", "5 minutes", "1 minute"),
        aggregates=instruments.outcome_counts() | instruments.probability_summary(),
        derived=derived_cols,
    )
    alerts_df = alerts.keep_up(requests, Workspace(spark, out_dir), trigger)
    return alerts_df.select("window_start", "predictions", "errors", *derived_cols)


def stream_feature_buckets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain numeric input histograms in ``input_histograms``, over 30-minute windows sliding every five minutes."""
    df = trigger.read(spark, data_dir, "prediction_log").select(
        "request_id", "ts", *instruments.observed_inputs()
    )
    window = F.window("ts", "30 minutes", "5 minutes")
    histograms = RunningTotals(
        "input_histograms", window=window, aggregates=instruments.input_histograms()
    )
    return instruments.explode_input_buckets(
        histograms.keep_up(df, Workspace(spark, out_dir), trigger), "window_start"
    )


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily input drift results in ``daily_drift``, updating them when late data arrives.

    Each day's value counts are stored in ``daily_value_counts``. A micro-batch compares only the
    days it affects against the training baseline.
    """
    out = Workspace(spark, out_dir)
    day_keys = ["request_date"]
    counts_table, drift_table = (
        out.timed_table(name, "request_date")
        for name in ("daily_value_counts", "daily_drift")
    )
    baseline = materialize(value_counts(read_valid_features(spark, data_dir), FEATURES))

    def update_drift(batch: DataFrame, batch_id: int) -> None:
        increments = value_counts(with_derived(batch), FEATURES, day_keys)
        merge_batch(counts_table, increments, [*day_keys, "feature", "value"], batch_id)
        counts = counts_table.on_days_of(batch)
        scores = drift.with_drift_flags(
            drift.distances(drift.combine_value_counts(baseline, counts), day_keys),
            day_keys,
        )
        summary = scores.groupBy(*day_keys).agg(
            F.max("n_current").alias("n_current"),
            sort_array(collect_list(when(col("drifted"), col("feature")))).alias(
                "drifted_features"
            ),
            F.max("score").alias("max_score"),
            F.max("dataset_drift").alias("retrain"),
        )
        drift_table.upsert(summary, day_keys)

    log_df = select_complete_inputs(
        trigger.read(spark, data_dir, "prediction_log"),
        "ts",
        day("ts").alias("request_date"),
    )
    run_deduplicated_stream(log_df, "daily_drift", out, trigger, update_drift)
    return drift_table.read(or_empty=_DAILY_DRIFT_SCHEMA)
