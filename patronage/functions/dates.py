"""Arithmetic on timezone-naive timestamps. A day is always 24 hours, regardless of daylight saving."""

import calendar
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def to_naive_timestamp(value: date | Column) -> Column:
    """Convert a date (at midnight), naive datetime or date column to ``timestamp_ntz``."""
    return (F.lit(value.isoformat()) if isinstance(value, date) else value).cast(
        "timestamp_ntz"
    )


def is_in_period(timestamp_col: str, start: date, end: date) -> Column:
    """Return whether a timestamp column is in the half-open interval ``[start, end)``."""
    return (F.col(timestamp_col) >= to_naive_timestamp(start)) & (
        F.col(timestamp_col) < to_naive_timestamp(end)
    )


def between(timestamp_col: str, start: str, end: str) -> Column:
    """Return whether a timestamp column is between ``start`` and ``end``, inclusive.

    The bounds are Spark-formatted timestamp strings because Python can't represent years after 9999.
    """
    return F.col(timestamp_col).between(
        to_naive_timestamp(F.lit(start)), to_naive_timestamp(F.lit(end))
    )


def count_dates_reached(timestamp_col: str, dates: Iterable[date]) -> Column:
    """Count the dates that start at or before each row's timestamp."""
    return F.expr(
        " + ".join(f"int(`{timestamp_col}` >= TIMESTAMP_NTZ '{day}')" for day in dates)
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the elapsed days from ``start`` to ``end``, floored. ``datediff`` would count date boundaries."""
    interval = end - start
    days = F.extract(F.lit("DAY"), interval)
    return days.cast("long") - (interval < F.make_dt_interval(days)).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00, including the fractional part."""
    return (
        (timestamp - to_naive_timestamp(date(1970, 1, 1)))
        .cast("decimal(18,6)")
        .cast("double")
    )


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def add_months(start: date, months: int) -> date:
    """Shift a date forward or backward by ``months``, clamping to the last day of the target month."""
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )


def monthly_dates(start: date, count: int) -> list[date]:
    """Return ``count`` dates at monthly intervals, beginning with ``start``."""
    return [add_months(start, months) for months in range(count)]
