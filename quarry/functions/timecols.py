"""Time bucketing in UTC, whatever the session time zone.

``to_utc_timestamp(ts, current_timezone())`` shifts an instant so that its
wall clock in the session zone reads the UTC wall clock; in a UTC session the
shift folds away to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_wall(ts) -> Column:
    return F.to_utc_timestamp(_c(ts), F.current_timezone())


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))


def week_start(day) -> Column:
    """Monday of the ISO week holding ``day`` (a date)."""
    return F.date_sub(_c(day), F.weekday(_c(day)))


def month_start(day) -> Column:
    return F.trunc(_c(day), "month")


def micros(ts) -> Column:
    return F.unix_micros(_c(ts))


def floor_instant(ts, seconds: int) -> Column:
    """Start of the fixed-width UTC bucket of ``seconds`` holding the instant."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(micros(ts) / F.lit(width)).cast("long") * F.lit(width))


def seconds_between(later, earlier) -> Column:
    """Difference of two instants in seconds, fractional part kept."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(1e6)


def months_between_starts(later_month, earlier_month) -> Column:
    """Whole calendar months between two month-start dates."""
    return ((F.year(later_month) - F.year(earlier_month)) * 12
            + F.month(later_month) - F.month(earlier_month)).cast("int")
