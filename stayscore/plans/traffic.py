"""Jobs that rebuild the service's counters and histograms from its access log and prediction log.

Requests are deduplicated by request ID.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stayscore.functions.clock import day, timestamp_literal
from stayscore.functions.metric_text import metric_family, format_sample_line
from stayscore.functions.numeric import finite_or_null, is_finite
from stayscore.functions.presentation import map_lookup
from stayscore.functions.structs import explode_records, alias_columns, record
from stayscore.operators import exposition, instruments
from stayscore.operators.exposition import Distribution
from stayscore.operators.frames import (
    prepare_requests_with_count,
    once_per_request,
    repartition_requests_by_range,
    with_share,
)
from stayscore.operators.instruments import (
    LATENCY_QUANTILES,
    MODEL_SECONDS_EDGES,
    REQUEST_LABELS,
    REQUEST_SECONDS_EDGES,
)
from stayscore.operators.ordered import Ordering, exact_quantiles
from stayscore.operators.profile import SKETCH_ACCURACY
from stayscore.session import materialize, get_shuffle_partitions
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace

_RECENT = timedelta(hours=1)
_REQUEST_DISTRIBUTIONS = [
    Distribution("http_request_duration_seconds", "duration_s", REQUEST_SECONDS_EDGES)
]
_CALL_DISTRIBUTIONS = [
    Distribution("predict_latency_seconds", "latency_s", MODEL_SECONDS_EDGES),
    Distribution("predict_probability", "probability"),
    *[
        Distribution(f"feature_{name}", name, edges)
        for name, edges in instruments.INPUT_EDGES.items()
    ],
]
_GAUGES = {
    "app_start_time_seconds": "When the instance started, in seconds since 1970.",
    "model_loaded": "1 if the instance has a model to score with.",
    "model_info": "The loaded model's version, type and validation F1.",
}
# Type and help text for each metric family.
_FAMILIES = {
    "http_requests_total": ["counter", "Requests answered."],
    "http_request_duration_seconds": ["histogram", "Time taken to answer a request."],
    "predict_total": ["counter", "Calls that were scored."],
    "predict_churn_total": ["counter", "Calls scored as churn."],
    "predict_no_churn_total": ["counter", "Calls scored as no churn."],
    "predict_errors_total": ["counter", "Calls that could not be scored."],
    "predict_latency_seconds": ["histogram", "Time that a call spent in the model."],
    "predict_probability": ["summary", "Probabilities of churn that were given."],
    **{
        f"feature_{name}": ["histogram", f"Values of {name} in calls."]
        for name in instruments.INPUT_EDGES
    },
    **{
        f"feature_{name}_total": ["counter", f"Calls by {name}."]
        for name in instruments.COUNTED_CATEGORICAL_FEATURES
    },
    **{name: ["gauge", text] for name, text in _GAUGES.items()},
}


def _request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per series. Each task handles few series, so labels compress well and few counts are shuffled."""
    series_cols = ["instance_id", *REQUEST_LABELS]
    series_hash = xxhash64(*series_cols)
    log, n_rows = prepare_requests_with_count(
        read_table(spark, data_dir, "http_requests").select("request_id", *series_cols)
    )
    requests = once_per_request(
        repartition_requests_by_range(log, n_rows, series_hash),
        series_hash.alias("series_hash"),
        *series_cols,
    )
    return requests.groupBy(*series_cols).agg(count("*").alias("n_requests"))


def _read_requests_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "http_requests").filter(is_finite("duration_s"))


def http_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by instance, method, endpoint and status, with each group's share of the instance's traffic."""
    return with_share(
        _request_counts(spark, data_dir),
        ["instance_id"],
        "n_requests",
        "instance_share",
    )


def http_latency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative latency histogram per method and endpoint."""
    histograms = (
        once_per_request(
            _read_requests_with_duration(spark, data_dir),
            "method",
            "endpoint",
            "duration_s",
        )
        .groupBy("method", "endpoint")
        .agg(
            instruments.cumulative_counts("duration_s", REQUEST_SECONDS_EDGES).alias(
                "counts"
            ),
            count("*").alias("n_requests"),
            F.sum("duration_s").alias("sum_seconds"),
        )
    )
    buckets = instruments.explode_buckets(
        instruments.edge_labels(REQUEST_SECONDS_EDGES), col("counts")
    )
    return histograms.select("method", "endpoint", buckets, "n_requests", "sum_seconds")


def prediction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome and error counts, a probability summary and a model latency histogram per instance."""
    success_cols = map(instruments.of_successes, ("probability", "latency_s"))
    counts = instruments.outcome_counts()
    return (
        once_per_request(
            read_table(spark, data_dir, "prediction_log"),
            "instance_id",
            "prediction",
            *success_cols,
        )
        .groupBy("instance_id")
        .agg(
            *alias_columns(counts),
            try_divide(counts["churn"], counts["predictions"]).alias("churn_share"),
            *alias_columns(instruments.probability_summary()),
            zeroifnull(F.sum("latency_s")).alias("latency_sum"),
            instruments.cumulative_counts("latency_s", MODEL_SECONDS_EDGES).alias(
                "latency_buckets"
            ),
        )
    )


def input_feature_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative histograms of the numeric input features per instance, including failed calls."""
    log = read_table(spark, data_dir, "prediction_log")
    calls = once_per_request(log, "instance_id", *instruments.observed_inputs())
    histograms = calls.groupBy("instance_id").agg(
        *alias_columns(instruments.input_histograms())
    )
    return instruments.explode_input_buckets(histograms, "instance_id")


def input_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the contract type and internet service inputs per instance."""
    category_cols = [
        f"inputs.{name}" for name in instruments.COUNTED_CATEGORICAL_FEATURES
    ]
    counts = (
        once_per_request(
            read_table(spark, data_dir, "prediction_log"), "instance_id", *category_cols
        )
        .unpivot(
            "instance_id",
            list(instruments.COUNTED_CATEGORICAL_FEATURES),
            "feature",
            "code",
        )
        .filter(col("code").isNotNull())
        .groupBy("instance_id", "feature", "code")
        .agg(count("*").alias("n_calls"))
    )
    return with_share(counts, ["instance_id", "feature"], "n_calls", "share")


def metrics_exposition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export request and prediction counters in Prometheus text format, with one page per instance."""
    samples = _counter_samples(spark, data_dir)
    return _export_metric_pages(
        samples, concat("value", lit(".0")), "counter_pages", Workspace(spark, out_dir)
    )


def _counter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = materialize(_request_counts(spark, data_dir))
    request_samples = exposition.counter_samples(
        counts, "http_requests_total", REQUEST_LABELS, "n_requests"
    )
    outcomes = (
        once_per_request(
            read_table(spark, data_dir, "prediction_log"), "instance_id", "prediction"
        )
        .groupBy("instance_id")
        .agg(*alias_columns(instruments.outcome_counts()))
        .join(counts.select("instance_id").distinct(), "instance_id", "full")
    )
    counters = explode_records(
        record(metric=metric, label_set="", value=zeroifnull(name))
        for name, metric in instruments.OUTCOME_METRICS.items()
    )
    return request_samples.unionByName(outcomes.select("instance_id", counters))


def histogram_exposition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each instance's latency and input histograms, probability summary and category counters."""
    samples = _distribution_samples(spark, data_dir)
    return _export_metric_pages(
        samples,
        col("value").cast("string"),
        "histogram_pages",
        Workspace(spark, out_dir),
    ).drop("line")


def _distribution_samples(
    spark: SparkSession, data_dir: str, instances: DataFrame | None = None
) -> DataFrame:
    """Build distribution samples, zero-filling the call distributions for any ``instances`` with no logged calls."""
    requests = once_per_request(
        _read_requests_with_duration(spark, data_dir),
        "instance_id",
        "method",
        "endpoint",
        "duration_s",
    )
    success_cols = map(instruments.of_successes, ("probability", "latency_s"))
    category_cols = [
        f"inputs.{name}" for name in instruments.COUNTED_CATEGORICAL_FEATURES
    ]
    log = read_table(spark, data_dir, "prediction_log")
    calls = materialize(
        once_per_request(
            log,
            "instance_id",
            *success_cols,
            *instruments.observed_inputs(),
            *category_cols,
        )
    )
    samples = exposition.distribution_samples(
        requests, _REQUEST_DISTRIBUTIONS, ["method", "endpoint"]
    )
    padded_calls = (
        calls
        if instances is None
        else calls.unionByName(instances, allowMissingColumns=True)
    )
    samples = samples.unionByName(
        exposition.distribution_samples(padded_calls, _CALL_DISTRIBUTIONS)
    )
    for name in instruments.COUNTED_CATEGORICAL_FEATURES:
        counts = calls.groupBy("instance_id", name).count()
        samples = samples.unionByName(
            exposition.counter_samples(counts, f"feature_{name}_total", [name], "count")
        )
    return samples


def metric_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a full metrics page per instance: counters, histograms, summary and gauges, grouped by metric family.

    Each page is one text file with HELP and TYPE lines. The ``current_pages`` table points to each instance's
    directory. A rerun atomically updates the pointers of the exported instances and leaves the others unchanged.
    """
    counters = materialize(_counter_samples(spark, data_dir))
    instances = counters.select("instance_id").distinct()
    gauges = (
        read_table(spark, data_dir, "metric_samples")
        .filter(col("metric").isin(*_GAUGES) & is_finite("value"))
        .groupBy("instance_id", "metric")
        .agg(F.max(struct("ts", "label_set", "value")).alias("latest"))
        .join(instances, "instance_id", "semi")
        .select("instance_id", "metric", "latest.label_set", "latest.value")
    )
    samples = counters.unionByName(
        _distribution_samples(spark, data_dir, instances)
    ).unionByName(gauges)
    _, series, metric, edge = exposition.exposition_sort_keys()
    family = col("family")
    page_window = Window.partitionBy("instance_id").orderBy(
        "family", "series", metric, "edge"
    )
    # Row numbering and the export share one shuffle. Label parsing is expensive, so it runs before each page is
    # shuffled into a single partition. All other strings are built afterwards to reduce shuffle size.
    pages = materialize(
        samples.withColumns({"series": series, "edge": edge})
        .repartition(get_shuffle_partitions(spark), "instance_id")
        .withColumn("family", metric_family(metric))
        .withColumns(
            {
                "position": row_number().over(page_window),
                "previous_family": lag(family).over(page_window),
            }
        )
        .select(
            "instance_id",
            "metric",
            "label_set",
            "family",
            map_lookup(_FAMILIES, family)[0].alias("kind"),
            "position",
            "value",
            format_sample_line(
                col("metric"), col("label_set"), col("value").cast("string")
            ).alias("line"),
            (~family.eqNullSafe(col("previous_family"))).alias("opens_family"),
        )
    )
    help_text = map_lookup(_FAMILIES, family)[1]
    line_with_header = format_string(
        "# HELP %1$s %2$s\n# TYPE %1$s %3$s\n%4$s", "family", help_text, "kind", "line"
    )
    lines = pages.withColumn(
        "line", when(col("opens_family"), line_with_header).otherwise(col("line"))
    )
    out = Workspace(spark, out_dir)
    export_dir = out.export_pages(
        "metric_pages", lines, "instance_id", ["position"], whole=True, gathered=True
    )
    current_pages = instances.withColumn(
        "folder", concat(lit(f"{export_dir}/instance_id="), "instance_id")
    )
    out.table("current_pages").upsert(current_pages, ["instance_id"])
    return pages.drop("opens_family")


def _export_metric_pages(
    samples: DataFrame, formatted_value: Column, name: str, out: Workspace
) -> DataFrame:
    """Export the samples as one page per instance, and return them with the formatted ``line`` column."""
    lines = materialize(
        samples.withColumn(
            "line", format_sample_line(col("metric"), col("label_set"), formatted_value)
        )
    )
    out.export_pages(name, lines, "instance_id", exposition.exposition_sort_keys())
    return lines


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily p50, p95 and p99 latency per endpoint from raw durations rather than histogram buckets."""
    percentiles = percentile_approx(
        "duration_s", list(LATENCY_QUANTILES.values()), SKETCH_ACCURACY
    )
    return (
        once_per_request(
            _read_requests_with_duration(spark, data_dir),
            day("ts").alias("request_date"),
            "endpoint",
            "duration_s",
        )
        .groupBy("request_date", "endpoint")
        .agg(
            count("*").alias("n"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ],
            F.max("duration_s").alias("max_seconds"),
        )
    )


def last_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, failures and exact latency quantiles per endpoint for the hour ending at the latest request."""
    log = read_table(spark, data_dir, "http_requests")
    latest_ts = log.agg(F.max("ts")).first()[0]
    last_hour = log.filter(
        col("ts") > timestamp_literal(latest_ts and latest_ts - _RECENT)
    )
    duration = finite_or_null("duration_s").alias("value")
    recent_requests = materialize(
        once_per_request(last_hour, "endpoint", "instance_id", "status", duration)
    )
    traffic = recent_requests.groupBy("endpoint").agg(
        count("*").alias("n_requests"),
        count_distinct("instance_id").alias("n_instances"),
        count_if(col("status") >= 400).alias("n_failed"),
        (count("*") / _RECENT.total_seconds()).alias("per_second"),
    )
    requests_with_duration = recent_requests.filter(col("value").isNotNull())
    duration_counts = requests_with_duration.groupBy("endpoint", "value").agg(
        count("*").alias("n")
    )
    cumulative_counts = Ordering.fitted(
        requests_with_duration, ["endpoint"], ["value"]
    ).running_sums(duration_counts, ["n"])
    return traffic.join(
        cumulative_counts.groupBy("endpoint").agg(*exact_quantiles(LATENCY_QUANTILES)),
        "endpoint",
        "left",
    )


def trace_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trace coverage of prediction calls, mean model latency and mean overhead per instance."""
    calls = (
        read_table(spark, data_dir, "http_requests")
        .filter(
            (col("method") == "POST")
            & (col("endpoint") == "/predict")
            & col("status").isin(200, 400)
        )
        .select(
            "request_id", "instance_id", finite_or_null("duration_s").alias("duration")
        )
        .dropDuplicates(["request_id"])
    )
    traces = (
        read_table(spark, data_dir, "prediction_log")
        .select(
            "request_id",
            finite_or_null("latency_s").alias("latency"),
            lit(True).alias("traced"),
        )
        .dropDuplicates(["request_id"])
    )
    overhead = col("duration") - col("latency")
    return (
        calls.join(traces, "request_id", "left")
        .groupBy("instance_id")
        .agg(
            count("*").alias("n_calls"),
            count("traced").alias("n_traced"),
            (count("traced") / count("*")).alias("traced_share"),
            avg(when(overhead.isNotNull(), col("latency"))).alias("mean_model_s"),
            avg(overhead).alias("mean_overhead_s"),
        )
    )
