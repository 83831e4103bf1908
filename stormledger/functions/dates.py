"""UTC date and duration expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_micros, unix_seconds

MICROS_PER_DAY = 86_400 * 10**6


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)
