"""Reporting periods and clock values.

Jobs never read the clock: ``as_of`` is a parameter.  Period bounds are
computed once on the driver and enter plans as literals, so Catalyst can
push them to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_lit(value) -> Column:
    return F.lit(to_datetime(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(to_date(value))


def period_bounds(period: str, as_of, start_date=None, end_date=None) -> tuple[dt.date, dt.date]:
    """First and last day of a named period ending at the date of ``as_of``.

    today, yesterday, week (from Monday), month, quarter, year, or custom
    with both dates given; anything else means month.
    """
    d = to_date(as_of)
    if period == "today":
        return d, d
    if period == "yesterday":
        y = d - dt.timedelta(days=1)
        return y, y
    if period == "week":
        return d - dt.timedelta(days=d.weekday()), d
    if period == "quarter":
        return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1), d
    if period == "year":
        return dt.date(d.year, 1, 1), d
    if period == "custom" and start_date is not None and end_date is not None:
        return to_date(start_date), to_date(end_date)
    return d.replace(day=1), d


def in_period(created_at: Column, period: str, as_of, start_date=None, end_date=None) -> Column:
    """created_at from the first day 00:00 up to and including the midnight
    after the last day."""
    start, end = period_bounds(period, as_of, start_date, end_date)
    lo = dt.datetime(start.year, start.month, start.day)
    hi = dt.datetime(end.year, end.month, end.day) + dt.timedelta(days=1)
    return (created_at >= ts_lit(lo)) & (created_at <= ts_lit(hi))


def since(created_at: Column, as_of, days: int) -> Column:
    """created_at at or after as_of minus ``days`` days, with no upper bound."""
    return created_at >= ts_lit(to_datetime(as_of) - dt.timedelta(days=days))


def on_date(ts: Column, day) -> Column:
    """ts falls on the calendar date ``day`` (a range, so it prunes files)."""
    d = to_date(day)
    lo = dt.datetime(d.year, d.month, d.day)
    return (ts >= ts_lit(lo)) & (ts < ts_lit(lo + dt.timedelta(days=1)))
