"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    format_string,
    get,
    length,
    lit,
    overlay,
    percentile_approx,
    regexp_replace,
    repeat,
    rint,
    rpad,
    split,
    substring_index,
    transform,
    try_divide,
    when,
)

# An optional sign, ASCII digits with an optional decimal point, an optional exponent.
NUMERAL = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be negated safely."""
    return coalesce(condition, lit(False))


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN (which Spark orders above infinity). Nulls propagate."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so aggregates skip them."""
    return when(is_finite(value), as_column(value))


def is_whole(value: Column) -> Column:
    """Check whether a double has no fractional part."""
    return value == rint(value)


def round_even(value: Column | str, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def bucketize(
    value: Column | str, thresholds: Sequence[tuple[float, str]], default_label: str
) -> Column:
    """Return the label of the highest ``(lower_bound, label)`` threshold met, or ``default_label``. Nulls propagate."""
    value = as_column(value)
    cases = [
        when(value >= lower_bound, label)
        for lower_bound, label in sorted(thresholds, reverse=True)
    ]
    return coalesce(*cases, when(value.isNotNull(), default_label))


def parse_double(text: Column | str) -> Column:
    """Parse a string as a finite double, returning null if it is invalid.

    A plain cast is too lenient: it also accepts ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    Categorical codes are single digits, so they take a fast path that skips the regex and the string cast.
    """
    text = as_column(text)
    fast_path = when(
        text.isin(*string.digits), (F.ascii(text) - ord("0")).cast("double")
    )
    return fast_path.when(
        text.rlike(rf"\A{NUMERAL}\z"), finite_or_null(text.try_cast("double"))
    )


def format_decimal(value: Column) -> Column:
    """Format a finite double as the shortest string that round-trips, with no exponent or trailing '.0'."""
    magnitude = F.abs(value)
    magnitude_str = magnitude.cast("string")
    is_plain = ~magnitude_str.contains("E") & (length(magnitude_str) <= 16)
    text = when(is_plain, regexp_replace(magnitude_str, r"\.0\z", "")).otherwise(
        _format_positive_decimal(magnitude)
    )
    return concat(when(value < 0, "-").otherwise(""), text)


def _format_positive_decimal(magnitude: Column) -> Column:
    """Format a positive double in positional notation, using the fewest digits that round-trip."""

    def to_positional(scientific: Column) -> Column:
        digits = regexp_replace(scientific, r"\.|0*e.*", "")
        decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
        return (
            when(
                decimal_pos <= 0,
                concat(lit("0."), repeat(lit("0"), -decimal_pos), digits),
            )
            .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
            .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
        )

    candidates = array(
        *[format_string(f"%.{decimals}e", magnitude) for decimals in (14, 15, 16)]
    )
    exact_matches = F.filter(
        candidates, lambda text: text.try_cast("double") == magnitude
    )
    return get(transform(exact_matches, to_positional), 0)


def quantile_sketch(value: Column | str, n_points: int, accuracy: int) -> Column:
    """Aggregate values into evenly spaced approximate quantiles, whose CDF is within
    ``1 / (2 * n_points) + 1 / accuracy`` of the empirical CDF."""
    midpoints = ",".join(str((index + 0.5) / n_points) for index in range(n_points))
    return percentile_approx(
        value, split(lit(midpoints), ",").cast("array<double>"), accuracy
    )


def count_below(
    sorted_array: Column, max_length: int, value: Column, or_equal: bool = False
) -> Column:
    """Count elements below ``value`` by binary search of an ascending array of at most ``max_length`` elements."""

    def search_step(count: Column, stride: Column) -> Column:
        probe = get(sorted_array, count + stride - 1)
        return when(
            probe <= value if or_equal else probe < value, count + stride
        ).otherwise(count)

    strides = [2**power for power in reversed(range(max(max_length, 1).bit_length()))]
    return aggregate(lit(strides), lit(0), search_step)
