"""UTC calendar arithmetic that does not depend on the session's time zone.

Timestamp columns are passed by name.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    months_between,
    timestamp_micros,
    unix_date,
)

MICROS_PER_DAY = 86_400_000_000


def _floor_div_sql(dividend: str, divisor: int) -> str:
    return f"(({dividend}) - pmod({dividend}, {divisor})) div {divisor}"


def _utc_date_sql(timestamp_col: str) -> str:
    epoch_days = _floor_div_sql(f"unix_micros({timestamp_col})", MICROS_PER_DAY)
    return f"date_from_unix_date(CAST({epoch_days} AS INT))"


def utc_midnight_literal(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on ``day``."""
    return expr(f"TIMESTAMP_LTZ '{day.isoformat()} 00:00:00Z'")


def before(day: date, timestamp_col: str = "event_timestamp") -> Column:
    """Check whether the timestamp is before the start of ``day`` in UTC."""
    return col(timestamp_col) < utc_midnight_literal(day)


def utc_date(timestamp_col: str = "event_timestamp") -> Column:
    return expr(_utc_date_sql(timestamp_col))


def utc_month(timestamp_col: str = "event_timestamp") -> Column:
    """Return the first day of the timestamp's UTC month."""
    return expr(f"trunc({_utc_date_sql(timestamp_col)}, 'month')")


def utc_quarter(timestamp_col: str = "event_timestamp") -> Column:
    """Return the first day of the timestamp's UTC quarter."""
    return expr(f"trunc({_utc_date_sql(timestamp_col)}, 'quarter')")


def utc_day_start(day: Column) -> Column:
    """Convert a date column to timestamps at midnight UTC."""
    return timestamp_micros(unix_date(day) * MICROS_PER_DAY)


def month_offset(first_month: date, timestamp_col: str = "event_timestamp") -> Column:
    """Return the timestamp's zero-based offset in calendar months from ``first_month``."""
    return months_between(
        utc_month(timestamp_col), lit(first_month.replace(day=1))
    ).cast("int")


def time_bucket(days: int, timestamp_col: str = "event_timestamp") -> Column:
    """Return the timestamp's bucket index, for epoch-aligned buckets of ``days`` * 24 hours."""
    return expr(_floor_div_sql(f"unix_micros({timestamp_col})", days * MICROS_PER_DAY))


def micros_between(start_col: str, end_col: str) -> Column:
    return expr(f"unix_micros({end_col}) - unix_micros({start_col})")


def millis_between(start_col: str, end_col: str) -> Column:
    """Return the milliseconds between two timestamps, rounded toward negative infinity."""
    return expr(
        _floor_div_sql(f"unix_micros({end_col}) - unix_micros({start_col})", 1000)
    )


def add_days(timestamp_col: str, days: int) -> Column:
    """Add exactly ``days`` * 24 hours; adding an interval would be affected by DST transitions."""
    return expr(
        f"timestamp_micros(unix_micros({timestamp_col}) + {days * MICROS_PER_DAY})"
    )
