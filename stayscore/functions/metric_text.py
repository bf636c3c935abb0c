"""Parse and format metrics exposition text: ``name{label="value",...} number``, one sample per line."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substr,
    substring_index,
    when,
)

from stayscore.functions.numeric import NUMERAL, parse_double

_LABEL_VALUE = r'(?:[^"\\]++|\\.)*+'
_PAIR = rf'[a-zA-Z_][a-zA-Z0-9_]*+="{_LABEL_VALUE}"'
_SERIES = rf"(?s)\A[a-zA-Z_:][a-zA-Z0-9_:]*+(?:\{{(?:{_PAIR}(?:,{_PAIR})*+)?\}})?"
_SAMPLE_LINE = rf"{_SERIES} (?:{NUMERAL}|NaN|[+-]Inf)\z"

# Escape sequences for backslashes, double quotes and newlines in label values.
_ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"))


def label_value(label_set: Column, name: str) -> Column:
    """Extract a label's unescaped value, or null if absent. Never matches inside another label's value."""
    pattern = (
        rf'(?s)\A(?:(?!{name}=)[^=]*+="{_LABEL_VALUE}",)*+{name}=("{_LABEL_VALUE})"'
    )
    escaped = substr(nullif(regexp_extract(label_set, pattern, 1), lit("")), lit(2))
    with_newlines = regexp_replace(escaped, r"\G((?:[^\\]++|\\[^n])*+)\\n", "$1\n")
    return regexp_replace(with_newlines, r'\\([\\"])', "$1")


def label_set_text(labels: Mapping[str, Column]) -> Column:
    """Serialize labels as escaped, comma-separated ``name="value"`` pairs, sorted by name."""
    pairs = []
    for name in sorted(labels):
        text = labels[name].cast("string")
        for raw, escaped in _ESCAPES:
            text = replace(text, lit(raw), lit(escaped))
        pairs.append(concat(lit(f'{name}="'), text, lit('"')))
    return concat_ws(",", *pairs)


def without_label(label_set: Column, name: str) -> Column:
    """Remove the named label from a label set."""
    pairs = regexp_extract_all(label_set, lit(f"(?s){_PAIR}"), 0)
    return array_join(F.filter(pairs, lambda pair: ~pair.startswith(f"{name}=")), ",")


def metric_family(metric: Column) -> Column:
    """Return the metric family name by stripping any histogram or summary suffix."""
    return regexp_replace(metric, r"_(bucket|count|sum)\z", "")


def bucket_upper_bound(le: Column) -> Column:
    """Parse a histogram bucket's upper bound, returning null unless the label is numeric or +Inf."""
    return when(le == "+Inf", math.inf).otherwise(parse_double(le))


def format_sample_line(metric: Column, label_set: Column, value_str: Column) -> Column:
    """Format a sample as an exposition line, given its value as a string."""
    label_block = when(label_set == "", "").otherwise(
        concat(lit("{"), label_set, lit("}"))
    )
    return concat(metric, label_block, lit(" "), value_str)


def is_sample_line(line: Column) -> Column:
    """Check whether the line is a well-formed series name followed by a number, NaN, +Inf or -Inf."""
    value_str = _number_text(line)
    return line.rlike(_SAMPLE_LINE) & (
        value_str.isin("NaN", "+Inf", "-Inf") | parse_double(value_str).isNotNull()
    )


def parse_sample_line(line: Column) -> list[Column]:
    """Parse a line that passes ``is_sample_line`` into metric, label_set and value columns."""
    return [
        substring_index(substring_index(line, " ", 1), "{", 1).alias("metric"),
        regexp_extract(line, r"(?s)\{(.*)\}", 1).alias("label_set"),
        _number_text(line).try_cast("double").alias("value"),
    ]


def _number_text(line: Column) -> Column:
    return substring_index(rtrim(line), " ", -1)
