"""Date and timestamp expressions, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def week_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(column), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds between two timestamps, negative if `end` precedes `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours between two timestamps, negative if `end` precedes `start`."""
    return micros_between(start, end) / MICROS_PER_HOUR


def parse_date_prefix(column: Column | str) -> Column:
    """Parse a string's leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    return F.regexp_extract(column, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def format_feed_date(column: Column | str) -> Column:
    """Format a timestamp for feeds, e.g. `Tue, 02 Jan 2024 09:05:00 GMT`."""
    return F.date_format(column, "EEE, dd MMM yyyy HH:mm:ss 'GMT'")
