"""Date windows and integer date and time keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_months(day: Column | dt.date, months: int) -> Column:
    """The date ``months`` months away, clamped to the end of a shorter month."""
    day = F.lit(day) if isinstance(day, dt.date) else day
    return F.add_months(day, months)


def day_bounds(day: Column | dt.date) -> tuple[Column, Column]:
    """00:00:00 and 23:59:59 of a day, as timestamps without a zone.

    The end is 23:59:59.000000, so the last fraction of a second of the day is
    outside; that mirrors a bound built from whole date and time parts.
    """
    day = F.lit(day) if isinstance(day, dt.date) else day
    start = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(23), F.lit(59), F.lit(59))
    return start, end


def trailing_window(as_of: dt.date, months: int) -> tuple[Column, Column]:
    """Inclusive bounds from midnight ``months`` months before ``as_of`` to 23:59:59 of ``as_of``.

    Built from literals, so Catalyst folds both bounds to constants and the range
    reaches the Parquet scan as a pushed filter.
    """
    start, _ = day_bounds(shift_months(as_of, -months))
    _, end = day_bounds(as_of)
    return start, end


def date_key(ts: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a date or timestamp."""
    ts = _col(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key(ts: Column | str) -> Column:
    """Integer ``HHmmss`` of a timestamp, ignoring fractions of a second."""
    ts = _col(ts)
    return (F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)).cast("int")


def year_month(ts: Column | str) -> tuple[Column, Column]:
    """Calendar year and month of a date or timestamp, as ``year`` and ``month`` integers."""
    ts = _col(ts)
    return F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month")


def key_year_month(key: Column | str) -> tuple[Column, Column]:
    """Year and month of an integer ``yyyyMMdd`` date key."""
    key = _col(key)
    return (F.floor(key / 10000)).cast("int").alias("year"), (F.floor(key / 100) % 100).cast("int").alias("month")
