"""Row filters of the returns extract and the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.functions.dates import trailing_window


def filter_document_type(df: DataFrame, column: str, document_type: str) -> DataFrame:
    """Keep one document type; type GUIDs compare ignoring letter case."""
    return df.where(F.upper(F.col(column)) == F.lit(document_type.upper()))


def trailing_months_predicate(column: str | Column, as_of: dt.date, months: int = 6) -> Column:
    """Timestamps from midnight ``months`` months before ``as_of`` to 23:59:59 of ``as_of``."""
    col = F.col(column) if isinstance(column, str) else column
    start, end = trailing_window(as_of, months)
    return col.between(start, end)


def filter_trailing_months(df: DataFrame, column: str, as_of: dt.date, months: int = 6) -> DataFrame:
    """Keep rows whose timestamp lies in the trailing window of ``months`` months ending on ``as_of``.

    Both ends are inclusive; the fraction of a second after 23:59:59 is excluded.
    The window is evaluated once per run, from ``as_of``.
    """
    return df.where(trailing_months_predicate(column, as_of, months))


def filter_not_free(df: DataFrame, flag: str = "ESGRATUITO") -> DataFrame:
    """Keep rows whose free-of-charge flag is exactly false; null flags are dropped."""
    return df.where(F.col(flag) == F.lit(False))


def split_by_status(df: DataFrame, column: str, values: Iterable[str]) -> dict[str, DataFrame]:
    """One filtered DataFrame per status value, compared exactly."""
    return {v: df.where(F.col(column) == F.lit(v)) for v in values}
