"""Display labels and formatting for scores, feature values and service health."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    format_string,
    get,
    lit,
    try_element_at,
    when,
)

from stayscore.functions.numeric import as_column, bucketize, is_whole, format_decimal
from stayscore.schema import DECISION_THRESHOLD, RAW_FIELDS

# Inclusive lower bounds of the risk bands and alert levels.
RISK_BANDS = ((0.35, "Medium"), (0.6, "High"))
CHURN_SHARE_LEVELS = ((0.3, "yellow"), (0.6, "red"))
CHURN_PERCENT_LEVELS = ((30, "yellow"), (60, "red"))
ERROR_PERCENT_LEVELS = ((5, "red"),)
ERROR_COUNT_LEVELS = ((1, "red"),)
TRAFFIC_LEVELS = ((100, "green"),)

_ACTIONS = {"High": "urgent_outreach", "Medium": "monitor", "Low": "maintain"}
_UNITS = {"tenure_months": " mo", "age": " yrs"}


def prediction(probability: Column | str) -> Column:
    """Return 1 if the churn probability exceeds the decision threshold, otherwise 0."""
    return (as_column(probability) > DECISION_THRESHOLD).cast("int")


def risk_band(probability: Column | str) -> Column:
    """Map a churn probability to 'Low', 'Medium' or 'High'."""
    return bucketize(probability, RISK_BANDS, "Low")


def recommended_action(band: Column) -> Column:
    """Return the recommended retention action for a risk band."""
    return map_lookup(_ACTIONS, band)


def top_feature(contributions: Column | str) -> Column:
    """Return the feature name of the first (strongest) contribution, or 'N/A' if there is none."""
    return coalesce(get(contributions, 0)["feature"], lit("N/A"))


def percent_text(probability: Column) -> Column:
    """Format a probability as a percentage with one decimal place, rounding half up."""
    return format_string("%.1f%%", F.round(probability, 3) * 100)


def alert_levels(error_pct: Column, churn_pct: Column) -> dict[str, Column]:
    """Return the alert levels for an error rate and a churn rate, both given as percentages."""
    return {
        "error_level": bucketize(error_pct, ERROR_PERCENT_LEVELS, "green"),
        "churn_level": bucketize(churn_pct, CHURN_PERCENT_LEVELS, "green"),
    }


def display_name(feature: Column) -> Column:
    """Return a raw feature's display name, leaving other names unchanged."""
    return coalesce(
        map_lookup({field.name: field.display_name for field in RAW_FIELDS}, feature),
        feature,
    )


def value_text(feature: Column, value: Column) -> Column:
    """Format a finite feature value for display as a category label, a price, or a number with its unit."""
    category_labels = map_lookup(
        {field.name: list(field.labels) for field in RAW_FIELDS if field.coded}, feature
    )
    return coalesce(
        get(category_labels, when(is_whole(value), value.try_cast("int"))),
        when(
            feature == "monthly_charges",
            concat(lit("$"), format_decimal(F.round(value))),
        ),
        concat_ws("", format_decimal(value), map_lookup(_UNITS, feature)),
    )


def map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]), key
    )
