"""DataFrame transforms: name checks, null rules in joins and aggregates, rankings."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bodega.operators import (
    align_series,
    drop_columns,
    drop_incomplete_rows,
    enrich,
    fill_missing,
    filter_not_free,
    group_mean,
    group_sum,
    lookup_key,
    nan_to_null,
    prefix_columns,
    rename_columns,
    top_k,
    top_k_per_group,
)


def test_drop_and_rename_reject_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(KeyError):
        drop_columns(df, ["a", "nope"])
    with pytest.raises(KeyError):
        rename_columns(df, {"nope": "c"})
    assert rename_columns(drop_columns(df, ["a"]), {"b": "c"}).columns == ["c"]
    assert prefix_columns(df, "X").columns == ["Xa", "Xb"]


def test_enrich_repeats_rows_per_match_and_keeps_misses(spark):
    left = spark.createDataFrame([("L1", "A"), ("L2", "b"), ("L3", "z")], "id string, k string")
    right = spark.createDataFrame([("a", 0), ("A", 19), ("B", 5)], "k2 string, rate int")
    out = enrich(left, right, "k", "k2", how="left", ignore_case=True)
    got = sorted((r.id, r.rate) for r in out.collect())
    assert got == [("L1", 0), ("L1", 19), ("L2", 5), ("L3", None)]


def test_lookup_key_null_safe_and_drop(spark):
    fact = spark.createDataFrame([("E1",), (None,), ("E9",)], "emp string")
    dim = spark.createDataFrame([(1, "E1"), (2, None)], "key long, alt string")
    kept = lookup_key(fact, dim, "emp", "alt", "key", "null")
    assert sorted(((r.emp, r.key) for r in kept.collect()), key=str) == sorted(
        [("E1", 1), (None, 2), ("E9", None)], key=str
    )
    dropped = lookup_key(fact, dim, "emp", "alt", "key", "drop")
    assert dropped.count() == 2


def test_group_sum_and_mean_null_rules(spark):
    df = spark.createDataFrame(
        [("a", "x", Decimal(1)), ("a", "x", None), ("b", "y", None), ("c", None, Decimal(5))],
        "code string, d string, q decimal(18,4)",
    )
    sums = {r.code: r.q for r in group_sum(df, ["code", "d"], "q").collect()}
    assert sums == {"a": Decimal(1), "b": Decimal(0)}
    means = {r.code: r.q for r in group_mean(df, ["code", "d"], "q").collect()}
    assert means == {"a": 1.0, "b": None}
    assert dict(group_sum(df, ["code", "d"], "q").dtypes)["q"] == "decimal(28,4)"


def test_filter_not_free(spark):
    df = spark.createDataFrame([(False,), (True,), (None,)], "ESGRATUITO boolean")
    assert filter_not_free(df).count() == 1


def test_top_k_ties_take_lower_code(spark):
    df = spark.createDataFrame([("B", 5), ("A", 5), ("C", 7), ("D", 1)], "code string, q int")
    out = top_k(df, [F.desc("q"), F.asc("code")], 2).collect()
    assert [(r.position, r.code) for r in out] == [(0, "C"), (1, "A")]


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 2), (1, "c", 1), (2, "d", 9)], "g int, code string, q int")
    out = top_k_per_group(df, ["g"], [F.desc("q")], 2).collect()
    assert sorted((r.g, r.position, r.code) for r in out) == [(1, 0, "a"), (1, 1, "b"), (2, 0, "d")]


def test_align_series_fills_gaps_with_zero(spark):
    df = spark.createDataFrame(
        [(2019, "Contestada"), (2020, "Contestada"), (2020, "No contestada"), (2021, "No contestada"), (2021, "otro")],
        "y int, s string",
    )
    out = align_series(df, "y", "s", {"Contestada": "a", "No contestada": "u"})
    assert sorted(tuple(r) for r in out.collect()) == [(2019, 1, 0), (2020, 1, 1), (2021, 0, 1)]


def test_missing_value_policies(spark):
    df = spark.createDataFrame([(1.5, "x", 1), (float("nan"), None, None), (None, "y", 3)], "f double, s string, i int")
    assert [r.f for r in nan_to_null(df).collect()] == [1.5, None, None]
    filled = fill_missing(df).collect()
    assert [r.s for r in filled] == ["x", " ", "y"] and filled[1].i is None
    assert drop_incomplete_rows(nan_to_null(df)).count() == 1


def test_lookup_repeats_row_per_duplicate_business_key(spark):
    fact = spark.createDataFrame([("900123",)], "alt string")
    dim = spark.createDataFrame([(7, "900123"), (8, "900123")], "key long, alt2 string")
    out = lookup_key(fact, dim, "alt", "alt2", "key", "null")
    assert sorted(r.key for r in out.collect()) == [7, 8]
