"""Enrichment joins and surrogate-key lookups.

Two null rules meet here. SQL joins never match null keys; the warehouse lookups
do (a null business key finds the dimension's null-keyed "unknown" member), so they
use a null-safe equality. Both are still plain hash or sort-merge equi-joins.

No side is broadcast by hint: Spark broadcasts a side only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold``, and AQE re-plans with runtime sizes,
so a dimension that grows past the threshold falls back to a shuffle join. AQE's
skew-join handling splits hot keys (the walk-in customer, the busiest cashier).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_key: str | Column,
    right_key: str | Column,
    how: str = "left",
    null_safe: bool = False,
    ignore_case: bool = False,
) -> DataFrame:
    """Join ``right``'s columns onto ``left`` by one key each side.

    Duplicate keys on the right repeat the left row once per match; nothing is
    deduplicated. With ``ignore_case`` the keys are compared upper-cased, for GUIDs.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    rk = right[right_key] if isinstance(right_key, str) else right_key
    if ignore_case:
        lk, rk = F.upper(lk), F.upper(rk)
    cond = lk.eqNullSafe(rk) if null_safe else lk == rk
    return left.join(right, cond, how)


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Column,
    business_key: str,
    surrogate_key: str,
    on_miss: str = "null",
) -> DataFrame:
    """Add ``surrogate_key`` by matching ``fact_key`` to the dimension's ``business_key``.

    Matching is exact and null-safe. ``on_miss="null"`` keeps unmatched rows with a
    null key; ``on_miss="drop"`` removes them. Several matches repeat the row. The
    dimension's business key column is kept so a caller can drop it explicitly.
    """
    if on_miss not in ("null", "drop"):
        raise ValueError(f"on_miss must be 'null' or 'drop', not {on_miss!r}")
    d = dim.select(F.col(business_key), F.col(surrogate_key))
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    how = "left" if on_miss == "null" else "inner"
    return fact.join(d, fk.eqNullSafe(d[business_key]), how)
