"""Conversions for UTC TIMESTAMP_NTZ values that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, trunc

_MICROSECOND = timedelta(microseconds=1)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // _MICROSECOND


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return call_function("div", timestamp - _epoch(), lit(_MICROSECOND))


def ticks_to_timestamp(
    ticks: Column, tick_duration: timedelta = _MICROSECOND
) -> Column:
    """Convert a number of ticks since the Unix epoch to a TIMESTAMP_NTZ."""
    return _epoch() + lit(tick_duration) * ticks


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(timestamp.cast("date"), "week")
