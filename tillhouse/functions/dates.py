"""Helpers for date keys (yyyymmdd), month keys (yyyymm) and timezone-naive timestamps.

Warehouse timestamps have no time zone. Nothing here converts through a timezone-aware timestamp,
so results do not depend on the session time zone or its daylight saving gaps.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

YEAR_MONTH = "int(date_key div 100)"


def date_key(column: str) -> Column:
    """Return the yyyymmdd key of a date or timestamp column."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def collect_date_keys(df: DataFrame) -> list[int]:
    """Collect the distinct date keys to the driver: one per day, regardless of row count."""
    return [row.date_key for row in df.select("date_key").distinct().collect()]


def filter_by_date_keys(df: DataFrame, date_keys: Collection[int]) -> DataFrame:
    """Filter to the given date keys, pruning `year_month` partitions if present."""

    def build_in_predicate(column: str, values: Collection[int]) -> str:
        return (
            f"{column} IN ({', '.join(map(str, sorted(values)))})"
            if values
            else "false"
        )

    if "year_month" in df.columns:
        df = df.filter(
            build_in_predicate("year_month", {int(key / 100) for key in date_keys})
        )
    return df.filter(build_in_predicate("date_key", date_keys))


def epoch_seconds(column: str) -> Column:
    """Convert a timezone-naive timestamp to wall-clock epoch seconds, truncating fractions."""
    return expr(
        f"unix_date(date({column})) * 86400L"
        f" + hour({column}) * 3600 + minute({column}) * 60 + second({column})"
    )


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would interpret a datetime in the system time zone."""
    return expr(
        f"TIMESTAMP_NTZ '{as_datetime(value).replace(tzinfo=None).isoformat()}'"
    )


def as_datetime(value: date | datetime) -> datetime:
    """Convert a date to a datetime at the start of that day; return a datetime unchanged."""
    return value if isinstance(value, datetime) else datetime.combine(value, time())


def as_date(value: date | datetime) -> date:
    """Return the date part of a date or datetime."""
    return as_datetime(value).date()


def to_date_key(day: date) -> int:
    """Convert a date to its yyyymmdd key."""
    return day.year * 10000 + day.month * 100 + day.day


def subtract_months(day: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return day.replace(
        year=year, month=month + 1, day=min(day.day, monthrange(year, month + 1)[1])
    )
