"""Arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Reports never read the system clock. Lookback windows use this unless `as_of` is given.
DEFAULT_AS_OF = datetime(2026, 3, 2)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; `lit` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal to compare with the difference of two timestamps or dates."""
    return expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour; `date_trunc` would convert via the session time zone."""
    midnight = f"CAST(CAST({column} AS date) AS timestamp_ntz)"
    return expr(f"{midnight} + make_dt_interval(0, hour({column}))")


def truncate_to_day(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return expr(f"CAST({column} AS date)")


def truncate_to_month(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return expr(f"trunc(CAST({column} AS date), 'month')")


def is_in_month(column: str, month: date) -> Column:
    """Check that a timestamp is in the given month, using a range for Parquet predicate pushdown."""
    start = timestamp_ntz_literal(datetime(month.year, month.month, 1))
    return (col(column) >= start) & (col(column) < start + expr("INTERVAL 1 MONTH"))


def parse_utc_offset(column: str) -> Column:
    """Parse a +HH:MM or -HH:MM offset into an interval, or null for any other format."""
    hours = f"CAST(left({column}, 3) AS int)"
    minutes = f"CAST(left({column}, 1) || right({column}, 2) AS int)"
    return expr(
        rf"IF({column} RLIKE r'^[+-]\d\d:\d\d\z', make_dt_interval(0, {hours}, {minutes}), NULL)"
    )
