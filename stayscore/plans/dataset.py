"""Jobs on the labelled customer table: validation, feature engineering, profiling, splits and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from stayscore.operators import profile
from stayscore.operators.features import (
    CLIP_BOUNDS,
    clip,
    fit_scaling,
    labelled_features,
    standardize,
)
from stayscore.operators.splits import with_folds, with_split
from stayscore.operators.validation import (
    DatasetValidationError,
    invalid_rows,
    is_valid,
    violation_counts,
)
from stayscore.schema import FEATURES, RAW_FEATURES, SCALED_FEATURES, UNSCALED_FEATURES
from stayscore.session import run_concurrently, materialize
from stayscore.settings import DEFAULTS, Settings
from stayscore.sources.datasets import admitted, read_subscribers, read_valid_features
from stayscore.sources.tables import read_table
from stayscore.sources.workspace import Workspace

_EXAMPLE_ROWS = 3


def subscriber_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that violates a column constraint, so the data owner can fix it."""
    return invalid_rows(read_table(spark, data_dir, "subscribers")).select(
        "customer_id", inline("violations")
    )


def violation_summary(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations per column and rule, and report whether the dataset is valid for training.

    Missing or extra columns always raise an error. With ``strict``, any invalid row also raises an error.
    """
    summary = violation_counts(read_subscribers(spark, data_dir))
    if strict:
        summary = materialize(summary)
        if failed_rules := summary.filter(col("n_violations") > 0).collect():
            details = ", ".join(
                f"{row.column_name} {row.rule} ({row.n_violations})"
                for row in failed_rules
            )
            raise DatasetValidationError(
                f"{failed_rules[0].n_invalid_rows} invalid rows: {details}"
            )
    return summary


def engineer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write model features for valid customers to the ``features`` table and quarantine invalid rows."""
    workspace = Workspace(spark, out_dir)
    with admitted(read_table(spark, data_dir, "subscribers"), workspace) as features:
        return workspace.table("features").replace(features)


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The model matrix with five features standardized. ``scaling.json`` keeps the moments for other rows."""
    features = read_valid_features(spark, data_dir)
    scaling = fit_scaling(features)
    Workspace(spark, out_dir).write_report("scaling", scaling)
    return standardize(features, scaling).select(
        "customer_id", *SCALED_FEATURES, *UNSCALED_FEATURES, "churn"
    )


def clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip every customer's numeric features to fixed bounds."""
    return clip(
        read_table(spark, data_dir, "subscribers").select("customer_id", *CLIP_BOUNDS),
        CLIP_BOUNDS,
    )


def data_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the dataset's size, class counts, churn rate and class balance."""
    return profile.class_balance(read_table(spark, data_dir, "subscribers"), settings)


def feature_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each feature's count, mean, standard deviation, min, max and exact quartiles, and export them as CSV."""
    statistics = profile.describe(read_valid_features(spark, data_dir))
    return Workspace(spark, out_dir).with_csv_copy("feature_statistics", statistics)


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's quartiles in a single pass, for datasets where exact quartiles are too expensive."""
    return profile.sketch_quartiles(read_valid_features(spark, data_dir, spread=True))


def correlation_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the Pearson correlation of every ordered pair of features and export the square matrix as CSV."""
    matrix = profile.correlations(read_valid_features(spark, data_dir))
    Workspace(spark, out_dir).export_csv("correlation_matrix", matrix)
    pairs = matrix.unpivot("feature", list(FEATURES), "feature_b", "correlation")
    return pairs.withColumnRenamed("feature", "feature_a")


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the holdout split to the ``train`` and ``validation`` tables and return each valid customer's split."""
    workspace = Workspace(spark, out_dir)
    features = with_split(read_valid_features(spark, data_dir), settings)

    def write_split(split: str) -> DataFrame:
        stored = workspace.table(split).replace(
            features.filter(col("split") == split).drop("split")
        )
        return stored.select("customer_id", "churn", lit(split).alias("split"))

    training, validation = run_concurrently(
        spark, lambda: write_split("train"), lambda: write_split("validation")
    )
    return training.unionByName(validation)


def training_feature_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each raw feature's mean over the training split, used as its baseline value in explanations."""
    training = with_split(read_valid_features(spark, data_dir), settings).filter(
        col("split") == "train"
    )
    return profile.raw_feature_means(training).unpivot(
        [], list(RAW_FEATURES), "feature", "mean"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each valid customer to a cross-validation fold, preserving the class balance in every fold."""
    return with_folds(read_valid_features(spark, data_dir), settings.seed).select(
        "customer_id", "churn", "fold"
    )


def dataset_lineage_record(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record the dataset's content hash, feature names and example IDs, which link a model to its training data."""
    record = record_dataset(
        read_table(spark, data_dir, "subscribers"),
        "subscribers",
        Workspace(spark, out_dir),
    )
    return record.drop("column_types", "examples")


def record_dataset(customers: DataFrame, name: str, out: Workspace) -> DataFrame:
    """Insert the dataset's lineage record into the ``datasets`` table if it is missing, and return the record."""
    totals = customers.agg(
        count("*").alias("n_rows"),
        count_if(is_valid()).alias("n_valid"),
        profile.content_hash().alias("data_hash"),
    )
    first_customers = (
        labelled_features(customers).orderBy("customer_id").limit(_EXAMPLE_ROWS)
    )
    examples = first_customers.select(struct("*").alias("example"))
    sorted_examples = sort_array(collect_list("example"))
    column_names, column_types = zip(*customers.dtypes, strict=True)
    record = materialize(
        totals.unionByName(examples, allowMissingColumns=True).agg(
            lit(name).alias("dataset"),
            lit("churn").alias("target"),
            *[F.max(column).alias(column) for column in totals.columns],
            lit(list(FEATURES)).alias("feature_names"),
            sorted_examples["customer_id"].alias("example_ids"),
            map_from_arrays(lit(list(column_names)), lit(list(column_types))).alias(
                "column_types"
            ),
            sorted_examples.alias("examples"),
        )
    )
    out.table("datasets").insert_missing(record, ["data_hash", "dataset"])
    return record
