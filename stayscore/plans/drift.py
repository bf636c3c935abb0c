"""Jobs that detect drift relative to the training data.

Live inputs are the logged requests whose 13 features are all finite, including failed and out-of-range requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    map_from_entries,
    struct,
    when,
)

from stayscore.functions.clock import day, week_start
from stayscore.operators import classification, drift
from stayscore.operators.features import (
    select_complete_inputs,
    unpivot_features,
    value_counts,
    with_derived,
)
from stayscore.operators.frames import once_per_request, salted_join
from stayscore.operators.splits import in_random_part
from stayscore.schema import (
    CATEGORICAL_FEATURES,
    DECISION_THRESHOLD,
    FEATURES,
    NUMERIC_FEATURES,
)
from stayscore.session import materialize, create_small_df
from stayscore.settings import DEFAULTS, Settings
from stayscore.sources.datasets import admitted, read_subscribers, read_valid_features
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace

_WEEK_KEY = ("week_start",)
_REPORT_COLUMNS = ("test", "score", "drifted")


def drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each feature's drift between a random quarter of the dataset and the rest, and flag dataset-level drift."""
    return report_drift(
        read_subscribers(spark, data_dir), Workspace(spark, out_dir), settings=settings
    )


def report_drift(
    customers: DataFrame,
    workspace: Workspace,
    current: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare ``current`` (by default a random holdout) with the reference data and write ``drift_report.json``."""
    with admitted(customers, workspace) as features:
        if current is None:
            counts = _counts_by_side(
                features.withColumn("is_current", in_random_part(features, settings))
            )
        else:
            with admitted(current, workspace.folder("current")) as current_features:
                reference = features.withColumn("is_current", lit(False))
                counts = _counts_by_side(
                    reference.unionByName(
                        current_features.withColumn("is_current", lit(True))
                    )
                )
    drift_results = drift.with_drift_flags(drift.two_sample_distances(counts), [])
    feature_rows = drift_results.collect()
    workspace.write_report(
        "drift_report",
        {
            **{
                name: feature_rows[0][name]
                for name in ("dataset_drift", "n_reference", "n_current")
            },
            "n_drifted_features": sum(row.drifted for row in feature_rows),
            "features": {
                row.feature: {name: row[name] for name in _REPORT_COLUMNS}
                for row in feature_rows
            },
        },
    )
    return create_small_df(workspace.spark, feature_rows, drift_results.schema)


def drift_distributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reference and current distributions for each ``drift_report`` score, showing where drift occurs."""
    features = read_valid_features(spark, data_dir)
    return drift.binned_shares(
        _counts_by_side(
            features.withColumn("is_current", in_random_part(features, settings))
        )
    )


def _counts_by_side(df: DataFrame) -> DataFrame:
    """Count each feature value separately for reference and current rows, as flagged by ``is_current``."""
    values = unpivot_features(df, FEATURES, ["is_current"])
    is_current = col("is_current")
    counts = count_if(~is_current).alias("base"), count_if(is_current).alias("cur")
    return materialize(values.groupBy("feature", "value").agg(*counts))


def _weekly_counts(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return value counts for the training data and for each week's live inputs."""
    requests = select_complete_inputs(
        read_table(spark, data_dir, "prediction_log"),
        week_start("ts").alias("week_start"),
    )
    live = with_derived(requests.dropDuplicates(["request_id"]))
    return value_counts(read_valid_features(spark, data_dir), features), value_counts(
        live, features, _WEEK_KEY
    )


def weekly_drift_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each week's live inputs with the training data and flag whether retraining is needed.

    Writes ``weekly_drift/<Monday>.json`` for each week in the input. Reports for other weeks are not modified.
    """
    scores = drift.distances(
        drift.combine_value_counts(*_weekly_counts(spark, data_dir, FEATURES)),
        _WEEK_KEY,
    )
    report = materialize(
        drift.with_drift_flags(scores, _WEEK_KEY).select(
            "week_start",
            "feature",
            "n_current",
            "score",
            "drifted",
            col("dataset_drift").alias("retrain"),
        )
    )
    results = map_from_entries(
        collect_list(struct("feature", struct("score", "drifted")))
    )
    week_start_str = col("week_start").cast("string").alias("week_start")
    workspace = Workspace(spark, out_dir).folder("weekly_drift")
    for week in (
        report.groupBy(week_start_str, "n_current", "retrain")
        .agg(results.alias("features"))
        .collect()
    ):
        workspace.write_report(week.week_start, week.asDict(recursive=True))
    return report


def drift_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test for each numeric feature and week."""
    cumulative_counts = drift.with_cumulative_counts(
        drift.combine_value_counts(*_weekly_counts(spark, data_dir, NUMERIC_FEATURES)),
        _WEEK_KEY,
    )
    return drift.kolmogorov_smirnov(cumulative_counts, [*_WEEK_KEY, "feature"])


def drift_chi_squared_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test for each categorical feature and week."""
    return drift.chi_squared(
        *_weekly_counts(spark, data_dir, CATEGORICAL_FEATURES), _WEEK_KEY
    ).drop("n_reference", "n_current")


def daily_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric feature's Kolmogorov-Smirnov distance to within 0.01, as a low-cost daily check."""
    requests = select_complete_inputs(
        read_table(spark, data_dir, "prediction_log"), day("ts").alias("request_date")
    )
    live = with_derived(requests.dropDuplicates(["request_id"]))
    return drift.sketched_ks_distance(
        read_valid_features(spark, data_dir), live, ["request_date"]
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served model's predicted probabilities on live traffic with those on its validation set."""
    value = col("probability").alias("value")
    row_count = F.count("*").alias("n")
    valid_predictions = read_table(spark, data_dir, "prediction_log").filter(
        col("prediction").isNotNull() & col("probability").between(0, 1)
    )
    runs = (
        read_table(spark, data_dir, "model_versions")
        .select("model_version", "run_id")
        .dropna()
    )
    live_counts = (
        once_per_request(valid_predictions, "model_version", value)
        .groupBy("model_version", "value")
        .agg(row_count)
    )
    validation_scores = classification.filter_valid_scores(
        read_table(spark, data_dir, "run_scores")
    ).filter(col("split") == "validation")
    live_counts = salted_join(live_counts, runs, "model_version", ["value"], "inner")
    counts = drift.combine_value_counts(
        validation_scores.groupBy("run_id", value).agg(row_count), live_counts
    )

    def summarize_scores(count_column: str, suffix: str, *group_keys: str) -> DataFrame:
        count = col(count_column)
        churn_count = when(col("value") > DECISION_THRESHOLD, count).otherwise(0)
        return (
            counts.filter(count > 0)
            .groupBy(*group_keys)
            .agg(
                F.sum(count).alias(f"n_{suffix}"),
                (F.sum(count * col("value")) / F.sum(count)).alias(f"mean_{suffix}"),
                (F.sum(churn_count) / F.sum(count)).alias(f"churn_share_{suffix}"),
            )
        )

    return (
        drift.kolmogorov_smirnov(
            drift.with_cumulative_counts(counts, ["model_version"], key="run_id"),
            ["model_version", "run_id"],
        )
        .join(summarize_scores("cur", "live", "model_version"), "model_version")
        .join(summarize_scores("base", "validation", "run_id"), "run_id")
        .select(
            "model_version",
            "run_id",
            *[
                f"{measure}_{suffix}"
                for measure in ("n", "mean", "churn_share")
                for suffix in ("live", "validation")
            ],
            col("statistic").alias("ks_distance"),
        )
    )
