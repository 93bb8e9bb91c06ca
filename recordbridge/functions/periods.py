"""Named reporting periods turned into literal date bounds.

Bounds are computed once on the driver, so the filter reaches the Parquet
scan as a plain range predicate. Every period is half-open:
``start <= value < end``, where ``end`` is the day after the last day,
so a timestamp late on the final day still counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

NAMED_PERIODS = ("today", "this_week", "this_month", "this_quarter", "this_year", "last_month")


def _as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value.strip())


def period_bounds(period: str, as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """``(start, end)`` with ``end`` exclusive, for a named period or ``"a,b"``."""
    day = _as_date(as_of)
    after = day + dt.timedelta(days=1)
    if period == "today":
        return day, after
    if period == "this_week":
        return day - dt.timedelta(days=day.weekday()), after
    if period == "this_month":
        return day.replace(day=1), after
    if period == "this_quarter":
        first_month = 3 * ((day.month - 1) // 3) + 1
        return day.replace(month=first_month, day=1), after
    if period == "this_year":
        return day.replace(month=1, day=1), after
    if period == "last_month":
        this_month = day.replace(day=1)
        previous = (this_month - dt.timedelta(days=1)).replace(day=1)
        return previous, this_month
    if "," in period:
        first, last = period.split(",", 1)
        start, stop = _as_date(first), _as_date(last)
        if stop < start:
            raise ValueError(f"period {period!r} ends before it starts")
        return start, stop + dt.timedelta(days=1)
    raise ValueError(f"unknown period {period!r}")


def in_period(column: Column, period: str, as_of: str | dt.date, is_date: bool = False) -> Column:
    """Predicate ``start <= column < end``; NULL never matches."""
    start, end = period_bounds(period, as_of)
    lo, hi = F.lit(start), F.lit(end)
    if not is_date:
        lo, hi = lo.cast("timestamp_ntz"), hi.cast("timestamp_ntz")
    return (column >= lo) & (column < hi)


def filter_period(df: DataFrame, column: str, period: str, as_of: str | dt.date) -> DataFrame:
    """Rows of ``df`` whose ``column`` falls in the period."""
    is_date = isinstance(df.schema[column].dataType, DateType)
    return df.filter(in_period(F.col(column), period, as_of, is_date))
