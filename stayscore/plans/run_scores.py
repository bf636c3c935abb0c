"""Evaluation metrics for past training runs, computed from each run's stored labels and probabilities.

Only rows with a label of 0 or 1 and a probability in [0, 1] are included. Rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from stayscore.functions.numeric import round_even
from stayscore.functions.structs import explode_records, record
from stayscore.operators import classification
from stayscore.schema import DECISION_THRESHOLD
from stayscore.settings import DEFAULTS, Settings
from stayscore.sources.datasets import read_valid_features
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace

_RUN_KEY = ("run_id",)
_RUN_SPLIT_KEY = ("run_id", "split")


def _read_scores(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    scores = classification.filter_valid_scores(
        read_table(spark, data_dir, "run_scores")
    )
    return scores.filter(col("split").isin(*splits)) if splits else scores


def _validation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.curve_points(
        classification.counts_by_threshold(
            _read_scores(spark, data_dir, "validation"), _RUN_KEY
        ),
        _RUN_KEY,
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and its derived metrics per run and split."""
    counts = classification.confusion_matrix(
        _read_scores(spark, data_dir), _RUN_SPLIT_KEY
    )
    return counts.withColumns(classification.confusion_measures())


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score and log loss of the predicted probabilities per run and split."""
    return classification.losses(_read_scores(spark, data_dir), _RUN_SPLIT_KEY)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision per run and split."""
    metrics = classification.quality(_read_scores(spark, data_dir), _RUN_SPLIT_KEY)
    return metrics.select(
        *_RUN_SPLIT_KEY, "n_positive", "n_negative", "roc_auc", "average_precision"
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC per run and split to within 0.002, without ranking the scores."""
    return classification.sketched_roc_auc(
        _read_scores(spark, data_dir), _RUN_SPLIT_KEY
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's validation ROC curve, with one point per distinct probability."""
    return _validation_curves(spark, data_dir).select(
        "run_id", "threshold", "tp", "fp", "tpr", "fpr"
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's validation precision-recall curve, with one point per distinct probability."""
    return _validation_curves(spark, data_dir).select(
        "run_id", "threshold", "n_flagged", "precision", "recall"
    )


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each run's validation probabilities with 50 equal-width bins."""
    return classification.histogram(
        _read_scores(spark, data_dir, "validation"), _RUN_KEY
    )


def class_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support on each run's validation split, and export them as CSV."""
    counts = classification.confusion_matrix(
        _read_scores(spark, data_dir, "validation"), _RUN_KEY
    )
    return Workspace(spark, out_dir).with_csv_copy(
        "class_report", classification.per_class_report(counts, _RUN_KEY)
    )


def overfit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each run's training and validation metrics."""

    def value_for_split(split: str) -> Column:
        return F.max(when(col("split") == split, col("value")))

    metrics = classification.quality(
        _read_scores(spark, data_dir, "train", "validation"), _RUN_SPLIT_KEY
    )
    metric_values = explode_records(
        record(metric=name, value=col(name)) for name in classification.OVERFIT_MEASURES
    )
    return (
        metrics.select(*_RUN_SPLIT_KEY, metric_values)
        .groupBy("run_id", "metric")
        .agg(
            value_for_split("train").alias("train_value"),
            value_for_split("validation").alias("validation_value"),
            count("*").alias("n_splits"),
        )
        .filter(col("n_splits") == 2)
        .drop("n_splits")
        .withColumn("gap", round_even(col("train_value") - col("validation_value"), 4))
    )


def best_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the threshold that maximizes each run's validation F1, and check that F1 against the quality gate."""
    threshold = col("threshold")
    best_point = F.max(struct("f1", "threshold", "n_flagged"))
    default_f1 = min_by("f1", when(threshold > DECISION_THRESHOLD, threshold))
    return (
        _validation_curves(spark, data_dir)
        .groupBy("run_id")
        .agg(
            best_point["threshold"].alias("threshold"),
            best_point["f1"].alias("best_f1"),
            best_point["n_flagged"].alias("n_flagged"),
            zeroifnull(default_f1).alias("default_f1"),
            (best_point["f1"] >= settings.min_f1).alias("passes_gate"),
        )
    )


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's training and validation customers are disjoint, and count unused valid customers.

    Includes all rows in both splits, even those with an invalid label or probability.
    """
    in_train = col("in_train")
    in_validation = col("in_validation")
    valid_customers = read_valid_features(spark, data_dir).select(
        "customer_id", lit(True).alias("valid")
    )
    split_membership = (
        read_table(spark, data_dir, "run_scores")
        .filter(col("split").isin("train", "validation"))
        .groupBy("run_id", "customer_id")
        .agg(
            count("*").alias("n"),
            bool_or(col("split") == "train").alias("in_train"),
            bool_or(col("split") == "validation").alias("in_validation"),
        )
    )
    return (
        split_membership.join(valid_customers, "customer_id", "left")
        .groupBy("run_id")
        .agg(
            count_if(in_train).alias("n_train"),
            count_if(in_validation).alias("n_validation"),
            count_if(in_train & in_validation).alias("n_both"),
            (F.sum("n") - count_if(in_train) - count_if(in_validation)).alias(
                "n_repeats"
            ),
            count_if(col("valid").isNull()).alias("n_not_valid"),
            (valid_customers.count() - count("valid")).alias("n_unused"),
        )
        .withColumn("is_disjoint", col("n_both") == 0)
    )
