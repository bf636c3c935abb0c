"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, trunc

from stayscore.functions.numeric import as_column

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(dt: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return lit(dt.isoformat() if dt else None).cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr("INTERVAL 1 SECOND") * seconds


def epoch_seconds(ts: Column | str) -> Column:
    """Convert a timestamp to fractional seconds since the Unix epoch."""
    return (
        call_function(
            "div",
            as_column(ts) - timestamp_literal(_EPOCH),
            expr("INTERVAL 1 MICROSECOND"),
        )
        / 1e6
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + seconds_interval(seconds)


def day(ts: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return as_column(ts).cast("date")


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(day(ts), "week")
