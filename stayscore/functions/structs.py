"""Helpers for building structs and rows from columns, and for let-binding values in expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_repeat, inline, lit, struct, transform


def record(**fields: object) -> Column:
    """Build a struct from columns and literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Column]) -> Column:
    """Explode each row into one row per struct, with the struct fields as columns."""
    return inline(array(*records))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once no matter how often ``func`` references it."""
    return transform(array_repeat(value, 1), func)[0]
