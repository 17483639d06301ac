"""Rankings and positions.

A global top-k plans as ``TakeOrderedAndProject``: each task keeps its own k best
rows and only those reach the final merge, so no full sort or single-task shuffle
of the input happens. Positions are numbered only after the limit (or on a
per-period aggregate), where the row count is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Zero-based position of each row in ``order``; use only on a bounded result."""
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` (ties do not add rows), with their position."""
    return series_position(df.orderBy(*order).limit(k), order, name)


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a zero-based position per group.

    The filter on the row number lets Spark insert a partial per-group limit before
    the shuffle, so each group moves at most ``k`` rows per task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .withColumn(name, (F.col("_rn") - 1).cast("int"))
        .drop("_rn")
    )
