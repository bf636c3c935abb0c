"""Jobs that explain the serving model on valid customers and format served predictions for display."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from stayscore.functions import presentation
from stayscore.functions.numeric import finite_or_null, is_finite, round_even
from stayscore.model import explain, scoring
from stayscore.model.saved import serving_model
from stayscore.operators.frames import (
    rank_by_importance,
    once_per_request,
    with_group_totals,
)
from stayscore.settings import DEFAULTS, Settings
from stayscore.sources.datasets import read_valid_features
from stayscore.sources.tables import read_table

_N_TOP_FEATURES = 6
# Fallback values for a missing probability, by predicted class.
_ASSUMED_IF_CHURN, _ASSUMED_IF_NOT = 0.9, 0.1


def leave_one_out_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top features, ranked by the score change when each is reset to its training mean."""
    model = serving_model(spark, data_dir)
    customers = read_valid_features(spark, data_dir, spread=True)
    explained = explain.with_contributions(
        customers, model.trees.probability, model.feature_means
    )
    entries = explained.select(
        "customer_id", posexplode("contributions").alias("index", "entry")
    )
    return entries.select(
        "customer_id", (col("index") + 1).alias("position"), "entry.*"
    )


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values per customer and feature. Together with base_value they sum to the log-odds."""
    trees = serving_model(spark, data_dir).trees
    return explain.exact_shapley(
        read_valid_features(spark, data_dir, spread=True), trees, keep=["customer_id"]
    )


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute Shapley value and report the direction of each effect."""
    return rank_by_importance(
        explain.shapley_by_feature(shapley_values(spark, data_dir)), "mean_abs_shapley"
    )


def shapley_sampled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate Shapley values of the raw inputs on the probability scale using model-agnostic sampling."""
    model = serving_model(spark, data_dir)
    customers = read_valid_features(spark, data_dir, spread=True)
    return explain.sampled_shapley(
        customers, model.trees.probability, model.feature_means, settings.seed
    )


def shuffled_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute permutation importance: the drop in F1 when one feature's values are permuted across customers."""
    return scoring.permutation_importance(
        read_valid_features(spark, data_dir),
        serving_model(spark, data_dir).trees,
        settings.seed,
    )


def boosting_round_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and F1 on fresh labelled data after each boosting round to find the best number of trees."""
    customers = read_valid_features(spark, data_dir, spread=True)
    round_metrics = scoring.metrics_by_tree_count(
        customers, serving_model(spark, data_dir).trees
    )
    # This unpartitioned window ranks only one row per tree.
    loss_rank = row_number().over(Window.orderBy(round_even("log_loss", 9), "n_trees"))
    return round_metrics.withColumn("is_best", loss_rank == 1)


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted label, risk band and recommended action for each served prediction."""
    predictions = read_table(spark, data_dir, "prediction_log").filter(
        col("prediction").isNotNull()
    )
    is_churn = col("prediction") == 1
    probability = coalesce(
        finite_or_null("probability"),
        when(is_churn, _ASSUMED_IF_CHURN).otherwise(_ASSUMED_IF_NOT),
    )
    band = presentation.risk_band("probability")
    return once_per_request(
        predictions, "prediction", probability.alias("probability")
    ).select(
        "request_id",
        when(is_churn, "Churn").otherwise("No Churn").alias("verdict"),
        band.alias("risk_band"),
        presentation.recommended_action(band).alias("action"),
        presentation.percent_text(col("probability")).alias("percent_text"),
    )


def _is_usable(entry: Column) -> Column:
    return entry["feature"].isNotNull() & is_finite(entry["contribution"])


def key_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six features of each served prediction, with display names, formatted values and bar sizes."""
    calls = read_table(spark, data_dir, "prediction_log").dropDuplicates(["request_id"])
    valid_entries = F.filter(
        "contributions", lambda entry: _is_usable(entry) & is_finite(entry["value"])
    )
    max_abs_contribution = greatest(
        array_max("kept.contribution"), -array_min("kept.contribution")
    )
    entries = (
        calls.withColumn("kept", valid_entries)
        .withColumn("strongest", max_abs_contribution)
        .select(
            "request_id",
            "strongest",
            posexplode(F.slice("kept", 1, _N_TOP_FEATURES)).alias("index", "entry"),
        )
    )
    feature = col("entry.feature")
    contribution = col("entry.contribution")
    return entries.select(
        "request_id",
        (col("index") + 1).alias("position"),
        presentation.display_name(feature).alias("display_name"),
        presentation.value_text(feature, col("entry.value")).alias("value_text"),
        when(contribution > 0, "Churn").otherwise("Retain").alias("direction"),
        (100 * try_divide(F.abs(contribution), "strongest")).alias("bar_pct"),
    )


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live contributions per model version and feature: magnitude, direction and times ranked first."""
    predictions = read_table(spark, data_dir, "prediction_log").filter(
        col("prediction").isNotNull()
    )
    version = coalesce("model_version", lit("unknown")).alias("model_version")
    calls = predictions.dropDuplicates(["request_id"]).select(version, "contributions")
    valid_entries = F.filter("contributions", _is_usable)
    contribution = col("entry.contribution")
    # A call with no valid entries gets a null top feature, so n_top sums to each model's call count.
    features = (
        calls.select(
            "model_version", posexplode_outer(valid_entries).alias("index", "entry")
        )
        .groupBy("model_version", col("entry.feature").alias("feature"))
        .agg(
            count("*").alias("n_listed"),
            count_if(contribution > 0).alias("n_toward_churn"),
            count_if(zeroifnull("index") == 0).alias("n_top"),
            F.sum(F.abs(contribution)).alias("strength"),
        )
    )
    return (
        with_group_totals(
            features, ["model_version"], ["feature"], n_calls=(F.sum, "n_top")
        )
        .filter(col("feature").isNotNull())
        .withColumn("mean_abs_contribution", col("strength") / col("n_calls"))
        .select(
            "model_version",
            "feature",
            "n_calls",
            "n_listed",
            "n_toward_churn",
            "n_top",
            "mean_abs_contribution",
        )
    )
