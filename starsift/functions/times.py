"""UTC date helpers for epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Zero is a sentinel for an unknown time, and values above the upper bound are in milliseconds.
MIN_TIMESTAMP = 1
MAX_TIMESTAMP = 4_000_000_000


def is_valid_timestamp(ts: Column) -> Column:
    """Check whether `ts` is a valid rating timestamp in epoch seconds."""
    return ts.between(MIN_TIMESTAMP, MAX_TIMESTAMP)


def utc_day(ts: Column) -> Column:
    """Convert `ts` to a UTC date."""
    return F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).try_cast("int"))


def utc_week(ts: Column) -> Column:
    """Truncate `ts` to the Monday that starts its UTC week."""
    return F.trunc(utc_day(ts), "week")


def utc_month(ts: Column) -> Column:
    """Truncate `ts` to the first day of its UTC month."""
    return F.trunc(utc_day(ts), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)
