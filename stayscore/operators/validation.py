"""Validate a typed customer table against the column contract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    nanvl,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StructType

from stayscore.functions.numeric import all_of, null_as_false, is_whole
from stayscore.functions.structs import record
from stayscore.schema import FIELDS, REQUIRED_COLUMNS, Field


class DatasetValidationError(ValueError):
    """Raised when a dataset violates the column contract in a way that must fail the job."""


def require_columns(schema: StructType) -> None:
    """Raise an error unless the schema contains exactly customer_id and the required columns, all numeric."""
    expected = {"customer_id", *REQUIRED_COLUMNS}
    missing = sorted(expected - set(schema.names))
    extra = sorted(set(schema.names) - expected)
    if missing or extra:
        raise DatasetValidationError(
            f"missing columns: {missing}; extra columns: {extra}"
        )
    if non_numeric := sorted(
        column.name for column in schema if not isinstance(column.dataType, NumericType)
    ):
        raise DatasetValidationError(f"columns that do not hold numbers: {non_numeric}")


def get_field_attribute(
    attribute: str, index: Column, fields: Sequence[Field] = FIELDS
) -> Column:
    """Look up an attribute of the field at ``index`` (null if out of bounds), for checks over a row's values."""
    return get(lit([getattr(field, attribute) for field in fields]), index)


def in_range(field: Field, value: Column) -> Column:
    """Check that the value is in the field's range. Null stays null; NaN fails, as Spark sorts it above all numbers."""
    return value.between(field.least, field.greatest)


def is_allowed(field: Field, value: Column) -> Column:
    """Check that the value is in range and, if the field requires it, an integer."""
    return (
        in_range(field, value) & is_whole(value)
        if field.whole
        else in_range(field, value)
    )


def is_valid(fields: Sequence[Field] = FIELDS) -> Column:
    """Check that a row satisfies every rule. As a filter, this predicate is pushed down to the Parquet scan."""
    return all_of(is_allowed(field, col(field.name)) for field in fields)


def invalid_rows(
    customers_df: DataFrame, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Return the rows that fail validation, with a ``violations`` array of (column_name, rule, value)."""
    invalid_df = customers_df.filter(~null_as_false(is_valid(fields)))
    field_values = array(*[field.name for field in fields]).cast("array<double>")

    def get_violation(raw_value: Column, index: Column) -> Column:
        value = nanvl(raw_value, lit(None))
        passes_rule = value.between(
            get_field_attribute("least", index, fields),
            get_field_attribute("greatest", index, fields),
        )
        passes_rule &= is_whole(value) | ~get_field_attribute("whole", index, fields)
        rule = when(value.isNull(), "not_null").otherwise(
            get_field_attribute("rule", index, fields)
        )
        return when(
            ~null_as_false(passes_rule),
            record(
                column_name=get_field_attribute("name", index, fields),
                rule=rule,
                value=value,
            ),
        )

    return invalid_df.withColumn(
        "violations", array_compact(transform(field_values, get_violation))
    )


def violation_counts(customers_df: DataFrame) -> DataFrame:
    """Return the violation count and lowest failing customer ID per column and rule, in a single pass."""
    rule_aggs = [
        record(
            column_name=field.name,
            rule=rule,
            n_violations=count_if(is_violation),
            first_customer_id=F.min(when(is_violation, col("customer_id"))),
        )
        for field in FIELDS
        for rule, is_violation in _violation_conditions(field).items()
    ]
    totals_df = customers_df.agg(
        count("*").alias("n_rows"),
        count_if(~null_as_false(is_valid())).alias("n_invalid_rows"),
        array(*rule_aggs).alias("rules"),
    )
    return totals_df.select("*", inline("rules")).select(
        "column_name",
        "rule",
        "n_violations",
        try_divide("n_violations", "n_rows").alias("violation_share"),
        "first_customer_id",
        "n_invalid_rows",
        (col("n_invalid_rows") == 0).alias("dataset_passes"),
    )


def _violation_conditions(field: Field) -> dict[str, Column]:
    """Map each of the field's two rules to the condition under which a value violates it."""
    value = nanvl(col(field.name).cast("double"), lit(None))
    return {"not_null": value.isNull(), field.rule: ~is_allowed(field, value)}
