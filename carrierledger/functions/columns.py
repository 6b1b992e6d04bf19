"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierledger.sources.schemas import MONEY


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def lit_date(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def month_start(col: Column | str) -> Column:
    """First day of the calendar month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def week_start(col: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "week")


def money(col: Column) -> Column:
    """Round half away from zero to 6 decimals and narrow to decimal(18,6)."""
    return F.round(col, 6).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL on a NULL or zero denominator."""
    return F.try_divide(numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))


def relative_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous as a double, NULL when previous is NULL or 0."""
    return ratio(current - previous, previous)


def month_index(col: Column) -> Column:
    """A dense month number, usable as a range-window ordering key."""
    return F.year(col) * 12 + F.month(col) - 1


def months_in_range(start: Column, end: Column) -> Column:
    """Array of month starts touched by start..end inclusive; empty when invalid."""
    return F.when(
        start.isNotNull() & end.isNotNull() & (start <= end),
        F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
