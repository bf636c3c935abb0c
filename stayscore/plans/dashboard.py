"""The time-series store and the dashboard panels computed from it.

Rates are computed by summing counter increases over a window. They handle counter resets and are not extrapolated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stayscore.functions import presentation
from stayscore.functions.clock import epoch_seconds, timestamp_literal, seconds_interval
from stayscore.functions.metric_text import label_value
from stayscore.functions.numeric import (
    any_of,
    as_column,
    finite_or_null,
    bucketize,
    is_finite,
    parse_double,
)
from stayscore.operators import series
from stayscore.operators.frames import (
    key_bucket,
    salted_join,
    with_share,
    deduplicate_hot_keys,
)
from stayscore.operators.instruments import (
    COUNTED_CATEGORICAL_FEATURES,
    LATENCY_QUANTILES,
    OUTCOME_METRICS,
)
from stayscore.operators.ordered import Ordering
from stayscore.operators.scrapes import (
    SAMPLES_PER_TASK,
    merge_samples,
    max_sample_count,
    parse_pages,
)
from stayscore.operators.series import SERIES_KEY
from stayscore.session import run_concurrently, materialize
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace

RETENTION = timedelta(days=30)
_MINUTE = 60
_FIVE_MINUTES = 300
_HALF_HOUR = 1_800
_COUNTER_SUFFIXES = ("_total", "_bucket", "_sum", "_count")
_CHARTED_INPUTS = ("age", "tenure_months", "monthly_charges")
_START_TIME = "app_start_time_seconds"


def _read_samples(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    samples = read_table(spark, data_dir, "metric_samples")
    return samples.filter(col("metric").isin(*metrics)) if metrics else samples


def ingest_scrapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: str = "scoring",
) -> DataFrame:
    """Merge scraped pages into the time-series store, apply retention and return the stored samples.

    The store is the ``metric_samples`` table, partitioned by day, so the panels can use ``out_dir`` as their
    ``data_dir``. Invalid pages are quarantined in ``bad_pages``. Stored samples are never updated, so
    ingestion is idempotent: replaying a page or resuming an interrupted run creates no duplicates.
    """
    workspace = Workspace(spark, out_dir)
    store = workspace.timed_table("metric_samples", "ts")
    sample_key = [*SERIES_KEY, "ts"]
    input_samples = _read_samples(spark, data_dir)
    raw_pages = read_table(spark, data_dir, "scrape_pages", spread=True)
    body = col("body")
    is_bad = col("fault").isNotNull()
    # Materialize so pages are parsed only once. After parsing, only quarantined pages need their body.
    pages = materialize(
        parse_pages(raw_pages).withColumns(
            {"n": max_sample_count(body), "body": when(is_bad, body)}
        )
    )
    store_existed = store.exists()
    bucket = key_bucket("instance_id", "ts")
    timestamps = input_samples.select(
        bucket.alias("bucket"), "ts", lit(1).alias("n")
    ).union(pages.select(bucket, "ts", "n"))
    if store_existed:
        timestamps = timestamps.union(store.last_slot().select(bucket, "ts", lit(0)))
    max_ts, n_samples, bucket_counts = (
        timestamps.groupBy("bucket")
        .agg(F.max("ts").alias("ts"), F.sum("n").alias("n"), count("*").alias("n_rows"))
        .agg(
            F.max("ts"),
            zeroifnull(F.sum("n")),
            map_from_entries(collect_list(struct("bucket", "n_rows"))),
        )
        .first()
    )
    is_expired = col("ts") < timestamp_literal(max_ts and max_ts - RETENTION)

    retained_samples = deduplicate_hot_keys(
        input_samples.filter(~is_expired),
        bucket,
        bucket_counts,
        SAMPLES_PER_TASK,
        sample_key,
    )
    retained_pages = deduplicate_hot_keys(
        pages.filter(~is_expired), bucket, bucket_counts, SAMPLES_PER_TASK
    )
    merged = merge_samples(retained_samples, retained_pages, n_samples, store.layout())
    service_samples = merged.withColumn("service", lit(service))
    bad_pages = pages.filter(is_bad).drop("lines", "n").distinct()
    run_concurrently(
        spark,
        lambda: store.insert_missing(service_samples, sample_key),
        lambda: workspace.table("bad_pages").insert_missing(
            bad_pages, ["instance_id", "ts"]
        ),
    )
    if store_existed and max_ts:
        store.expire(max_ts - RETENTION)
    return store.read().drop("service")


def _latest_samples(samples: DataFrame, condition: Column) -> DataFrame:
    """Return the latest sample per matching series, plus a null-metric row per instance with the others' max ts."""
    series_columns = [
        when(condition, col(name)).alias(name) for name in ("metric", "label_set")
    ]
    last_value = finite_or_null(max_by("value", "ts"))
    return samples.groupBy("instance_id", *series_columns).agg(
        F.max("ts").alias("ts"), last_value.alias("value")
    )


def _is_fresh(ts: Column, as_of: Column) -> Column:
    return ts > as_of - seconds_interval(_FIVE_MINUTES)


def _latest_fresh_value(condition: Column, value: Column | str = "value") -> Column:
    """Aggregate an instance's ``_latest_samples`` to the latest matching value, or null if it is stale."""
    latest = F.max(when(condition, struct("ts", as_column(value).alias("reading"))))
    return when(_is_fresh(latest["ts"], F.max("ts")), latest["reading"])


def instance_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest scraped pages, then check whether each instance is up and has a registered model loaded."""
    return compute_instance_health(
        ingest_scrapes(spark, data_dir, out_dir),
        read_table(spark, data_dir, "model_versions"),
    )


def compute_instance_health(samples: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each instance's state as of its latest scrape, with the first failing check reported in ``health``."""
    metric = col("metric")
    label_set = col("label_set")
    version = label_value(label_set, "version")
    is_active_model = (
        (metric == "model_info") & (col("value") == 1) & version.isNotNull()
    )
    flag = when(col("value").isin(0, 1), col("value") == 1)
    latest_values = (
        _latest_samples(
            samples,
            (metric.isin("up", "model_loaded") & (label_set == ""))
            | (metric == "model_info"),
        )
        .groupBy("instance_id")
        .agg(
            F.max("ts").alias("as_of"),
            _latest_fresh_value(metric == "up", flag).alias("is_up"),
            _latest_fresh_value(metric == "model_loaded", flag).alias("model_loaded"),
            _latest_fresh_value(is_active_model, struct(version, label_set))[
                "label_set"
            ].alias("label_set"),
        )
        .withColumn("model_version", version)
    )
    health = (
        when(~col("is_up"), "down")
        .when(col("is_up").isNull() | col("model_loaded").isNull(), "unknown")
        .when(~col("model_loaded"), "no_model")
        .when(
            col("model_version").isNull() | (col("model_version") == "unknown"),
            "no_metadata",
        )
        .when(col("registered").isNull(), "unregistered")
        .otherwise("ok")
    )
    registered = versions.select("model_version", lit(True).alias("registered"))
    return salted_join(
        latest_values, registered, "model_version", ["instance_id"], "left"
    ).select(
        "instance_id",
        "as_of",
        "is_up",
        "model_loaded",
        "model_version",
        label_value(label_set, "type").alias("model_type"),
        parse_double(label_value(label_set, "f1")).alias("val_f1"),
        health.alias("health"),
    )


def status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's status, uptime, prediction counters, alert levels and model as of its latest scrape.

    A series with no samples in the five minutes up to that scrape is stale and is reported as null.
    """
    metric, value = col("metric"), col("value")

    is_status_metric = metric.isin("up", _START_TIME, *OUTCOME_METRICS.values()) & (
        col("label_set") == ""
    )
    version = label_value(col("label_set"), "version")
    latest_values = (
        _latest_samples(
            _read_samples(spark, data_dir), is_status_metric | (metric == "model_info")
        )
        .groupBy("instance_id")
        .agg(
            F.max("ts").alias("as_of"),
            _latest_fresh_value(metric == "up").alias("up"),
            _latest_fresh_value(metric == _START_TIME).alias("started"),
            *[
                _latest_fresh_value(metric == metric_name).alias(name)
                for name, metric_name in OUTCOME_METRICS.items()
            ],
            _latest_fresh_value(
                (metric == "model_info") & (value == 1) & version.isNotNull(), version
            ).alias("model_version"),
        )
    )
    churn_share = try_divide("churn", "predictions")
    return latest_values.select(
        "instance_id",
        "as_of",
        when(col("up") == 1, "UP").when(col("up") == 0, "DOWN").alias("api_status"),
        (epoch_seconds("as_of") - col("started")).alias("uptime_s"),
        *OUTCOME_METRICS,
        churn_share.alias("churn_share"),
        bucketize(churn_share, presentation.CHURN_SHARE_LEVELS, "green").alias(
            "churn_level"
        ),
        bucketize("errors", presentation.ERROR_COUNT_LEVELS, "green").alias(
            "error_level"
        ),
        bucketize("predictions", presentation.TRAFFIC_LEVELS, "blue").alias(
            "traffic_level"
        ),
        "model_version",
    )


def category_split_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each instance's requests by contract type and by internet service, as of its latest scrape."""
    metric_filters = {
        name: col("metric") == f"feature_{name}_total"
        for name in COUNTED_CATEGORICAL_FEATURES
    }
    latest = materialize(
        _latest_samples(_read_samples(spark, data_dir), any_of(metric_filters.values()))
    )
    feature = coalesce(
        *[when(is_metric, name) for name, is_metric in metric_filters.items()]
    )
    code = coalesce(
        *[
            when(metric_filters[name], label_value(col("label_set"), name))
            for name in metric_filters
        ]
    )
    counts = (
        latest.join(
            latest.groupBy("instance_id").agg(F.max("ts").alias("as_of")), "instance_id"
        )
        .filter(_is_fresh(col("ts"), col("as_of")))
        .select("instance_id", feature.alias("feature"), code.alias("code"), "value")
        .dropna()
        .groupBy("instance_id", "feature", "code")
        .agg(F.sum("value").alias("calls"))
    )
    return with_share(counts, ["instance_id", "feature"], "calls", "share")


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter series' increase per clock hour, handling counter resets and gaps."""
    counters = _read_samples(spark, data_dir).filter(
        any_of(col("metric").endswith(suffix) for suffix in _COUNTER_SUFFIXES)
    )
    hourly = series.with_boundary_increase(
        series.with_hour_summary(series.group_samples_by_hour(counters))
    )
    return hourly.filter(col("n_rises") > 0).select(
        *SERIES_KEY, "hour_start", "increase", "n_resets"
    )


def traffic_rate_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide one-minute rates for predictions, all requests and each status code."""
    increases = series.compute_increases(
        _read_samples(spark, data_dir, "predict_total", "http_requests_total"),
        ["status"],
    )
    http_lines = array(lit("all_http"), concat(lit("status_"), "status"))
    chart_lines = when(
        col("metric") == "predict_total", array(lit("predictions"))
    ).otherwise(http_lines)
    line_increases = increases.withColumn("line", explode(chart_lines)).filter(
        col("line").isNotNull()
    )
    sums = series.sliding_window_sums(
        line_increases, ["line"], {"increase": col("rise")}, _MINUTE
    )
    return sums.select(
        "eval_ts", "line", (col("increase") / _MINUTE).alias("per_second")
    )


def prediction_ratio_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instance's five-minute error rate, churn rate and average probability, with alert levels.

    ``error_pct`` divides errors by successes, so it can exceed 100; ``failure_pct`` divides them by all requests.
    """
    metrics = {
        name: OUTCOME_METRICS[name] for name in ("predictions", "errors", "churn")
    } | {
        "probability_sum": "predict_probability_sum",
        "probability_count": "predict_probability_count",
    }
    increase_columns = {
        name: when(col("metric") == metrics[name], col("rise")).otherwise(0.0)
        for name in metrics
    }
    increases = series.compute_increases(
        _read_samples(spark, data_dir, *metrics.values())
    )
    predictions = col("predictions")
    errors = col("errors")
    ratios = series.sliding_window_sums(
        increases, ["instance_id"], increase_columns, _FIVE_MINUTES
    ).select(
        "instance_id",
        "eval_ts",
        predictions,
        errors,
        try_divide(100 * errors, predictions).alias("error_pct"),
        try_divide(100 * errors, predictions + errors).alias("failure_pct"),
        try_divide(100 * col("churn"), predictions).alias("churn_pct"),
        try_divide("probability_sum", "probability_count").alias("avg_probability"),
    )
    return ratios.withColumns(
        presentation.alert_levels(col("error_pct"), col("churn_pct"))
    )


def model_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instance's five-minute p50, p95 and p99 model latency from its histogram buckets."""
    increases = series.compute_bucket_increases(
        _read_samples(spark, data_dir, "predict_latency_seconds_bucket")
    )
    buckets = series.sliding_window_sums(
        increases, ["instance_id", "edge", "le"], {"count": col("rise")}, _FIVE_MINUTES
    )
    return series.histogram_quantiles(
        buckets, ["instance_id", "eval_ts"], LATENCY_QUANTILES
    )


def endpoint_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide five-minute p95 request duration per endpoint from histogram buckets."""
    increases = series.compute_bucket_increases(
        _read_samples(spark, data_dir, "http_request_duration_seconds_bucket"),
        ["endpoint"],
    )
    buckets = series.sliding_window_sums(
        increases, ["endpoint", "edge", "le"], {"count": col("rise")}, _FIVE_MINUTES
    )
    return series.histogram_quantiles(
        buckets, ["endpoint", "eval_ts"], {"p95": LATENCY_QUANTILES["p95"]}
    )


def feature_distribution_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instance's thirty-minute cumulative histograms of age, tenure and charges."""
    increases = series.compute_bucket_increases(
        _read_samples(
            spark, data_dir, *[f"feature_{name}_bucket" for name in _CHARTED_INPUTS]
        )
    )
    sums = series.sliding_window_sums(
        increases,
        ["instance_id", "metric", "le"],
        {"increase": col("rise")},
        _HALF_HOUR,
    )
    feature = coalesce(
        *[
            when(col("metric") == f"feature_{name}_bucket", name)
            for name in _CHARTED_INPUTS
        ]
    )
    return sums.select(
        "instance_id", feature.alias("feature"), "le", "eval_ts", "increase"
    )


def instance_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each instance's failed scrapes, outages (consecutive failures), restarts and longest uptime."""

    def read_gauge(metric: str) -> DataFrame:
        return _read_samples(spark, data_dir, metric).filter(
            (col("label_set") == "") & is_finite("value")
        )

    scrapes = read_gauge("up").select(
        "instance_id", "ts", (col("value") != 0).cast("int").alias("answered")
    )
    # Gaps and islands: failed scrapes in the same outage share a running count of successful scrapes.
    scrape_counts = (
        Ordering.fitted(scrapes, ["instance_id"], ["ts"])
        .running_sums(scrapes.distinct(), ["answered"])
        .groupBy(
            "instance_id",
            when(col("answered") == 0, col("answered_upto")).alias("outage"),
        )
        .count()
    )
    n_failed = when(col("outage").isNotNull(), col("count")).otherwise(0)
    outage_stats = scrape_counts.groupBy("instance_id").agg(
        F.sum("count").alias("n_scrapes"),
        F.sum(n_failed).alias("n_down"),
        (1 - F.sum(n_failed) / F.sum("count")).alias("availability"),
        count("outage").alias("n_outages"),
        F.max(n_failed).alias("longest_outage_scrapes"),
    )
    start_times = series.explode_with_previous_value(
        series.group_samples_by_hour(read_gauge(_START_TIME))
    )
    uptime_stats = start_times.groupBy("instance_id").agg(
        count_if(col("value") != col("previous")).alias("n_restarts"),
        F.max(epoch_seconds("ts") - col("value")).alias("max_uptime_s"),
    )
    return outage_stats.join(uptime_stats, "instance_id", "left").fillna(
        0, ["n_restarts"]
    )
