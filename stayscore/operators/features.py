"""Feature engineering: transform raw customer columns into model inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    isnan,
    lit,
    stddev_pop,
    when,
    zeroifnull,
)

from stayscore.functions.numeric import all_of, null_as_false, is_finite, round_even
from stayscore.operators.validation import is_valid
from stayscore.schema import FEATURES, FIELDS, RAW_FEATURES, SCALED_FEATURES, SENIOR_AGE
from stayscore.session import create_small_df

# The (mean, population standard deviation) of each standardized feature.
Scaling = Mapping[str, Sequence[float]]

# Lower and upper bounds for clipping numeric outliers.
CLIP_BOUNDS = {
    "age": (18, 80),
    "tenure_months": (1, 72),
    "monthly_charges": (18.25, 118.75),
    "num_tickets": (0, 10),
}


def derived_features() -> dict[str, Column]:
    """Return expressions for senior_citizen, total_charges (lifetime billing) and ticket_rate (tickets per year)."""
    tenure = col("tenure_months")
    return {
        "senior_citizen": (col("age") >= SENIOR_AGE).cast("int"),
        "total_charges": round_even(tenure * col("monthly_charges"), 2),
        "ticket_rate": round_even(
            col("num_tickets") / greatest(tenure, lit(1)) * 12, 4
        ),
    }


def with_derived(df: DataFrame) -> DataFrame:
    """Add the ``derived_features`` columns."""
    return df.withColumns(derived_features())


def labelled_features(customers: DataFrame) -> DataFrame:
    """Select the ID, 16 features and label of each valid customer, cast to their declared types."""
    typed_cols = {field.name: col(field.name).cast(field.dtype) for field in FIELDS}
    return with_derived(customers.filter(is_valid()).withColumns(typed_cols)).select(
        "customer_id", *FEATURES, "churn"
    )


def select_complete_inputs(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select request_id, the given columns and the raw inputs of logged requests whose inputs are all finite."""
    inputs = requests.select("request_id", *columns, "inputs.*")
    return inputs.filter(all_of(is_finite(name) for name in RAW_FEATURES))


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to long format: ``id_cols``, ``feature`` and its ``value`` as a double."""
    doubles_df = df.select(*id_cols, *[col(name).cast("double") for name in features])
    return doubles_df.unpivot(list(id_cols), list(features), "feature", "value")


def value_counts(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each value of each feature."""
    return (
        unpivot_features(df, features, group_cols)
        .groupBy(*group_cols, "feature", "value")
        .agg(count("*").alias("n"))
    )


def with_feature_placeholders(df: DataFrame) -> DataFrame:
    """Add a null placeholder row per feature, so features with no values still appear in aggregations."""
    placeholders = create_small_df(
        df.sparkSession, [(name,) for name in FEATURES], "feature string"
    )
    return df.unionByName(placeholders.coalesce(1), allowMissingColumns=True)


def fit_scaling(df: DataFrame) -> Scaling:
    """Compute each scaled feature's mean and standard deviation. The deviation is exactly 0 for a constant feature."""
    moments = [
        array(
            zeroifnull(avg(name)),
            when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(0.0),
        )
        for name in SCALED_FEATURES
    ]
    return dict(zip(SCALED_FEATURES, df.agg(*moments).first(), strict=True))


def standardize(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Replace each scaled feature with its z-score, or with 0 if the feature is constant."""
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in scaling.items()
        }
    )


def clip(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Clip values to their bounds and count the clipped values per row in ``n_clipped``. NaN becomes null."""
    clipped, n_clipped = {}, lit(0)
    for name, (low, high) in bounds.items():
        value = when(~isnan(name), col(name))
        clipped[name] = when(value < low, low).when(value > high, high).otherwise(value)
        n_clipped += null_as_false(~value.between(low, high)).cast("int")
    return df.withColumns(clipped | {"n_clipped": n_clipped})
