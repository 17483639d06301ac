"""Properties over generated rows: lookups on unique keys keep every row, net totals
add up, and grouped sums do not depend on how rows are partitioned."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bodega.functions import line_total, net_line_total
from bodega.operators import group_sum, lookup_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

money = st.one_of(
    st.none(), st.decimals(min_value=Decimal("-99999"), max_value=Decimal("99999"), places=4, allow_nan=False)
)
codes = st.one_of(st.none(), st.sampled_from(["A", "a", "B", "C ", "", "Ñ"]))


@SETTINGS
@given(keys=st.lists(codes, max_size=30), dim_keys=st.sets(st.sampled_from(["A", "B", "Ñ", "Z"]), max_size=4))
def test_left_lookup_on_unique_keys_keeps_rows(spark, keys, dim_keys):
    fact = spark.createDataFrame([(k,) for k in keys], "k string")
    dim = spark.createDataFrame([(i, k) for i, k in enumerate(sorted(dim_keys))], "sk long, alt string")
    out = lookup_key(fact, dim, "k", "alt", "sk", "null")
    assert out.count() == len(keys)
    matched = out.where(F.col("sk").isNotNull()).count()
    assert matched == sum(1 for k in keys if k in dim_keys)


@SETTINGS
@given(rows=st.lists(st.tuples(money, money, money), min_size=1, max_size=25))
def test_net_total_is_gross_total_plus_vat_total(spark, rows):
    df = spark.createDataFrame(rows, "q decimal(18,4), gross decimal(18,4), vat decimal(18,4)")
    out = df.select(
        net_line_total("q", "gross", "vat").alias("net"),
        line_total("q", "gross").alias("g"),
        line_total("q", "vat").alias("v"),
    ).collect()
    for (q, g, v), r in zip(rows, out):
        if q is None or g is None or v is None:
            assert r.net is None
        else:
            assert r.net == r.g + r.v == q * g + q * v


@SETTINGS
@given(rows=st.lists(st.tuples(codes, money), max_size=40), parts=st.integers(min_value=1, max_value=7))
def test_group_sum_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, q decimal(18,4)")
    one = {r.k: r.q for r in group_sum(df.coalesce(1), ["k"], "q").collect()}
    many = {r.k: r.q for r in group_sum(df.repartition(parts), ["k"], "q").collect()}
    assert one == many
    expected = {}
    for k, q in rows:
        if k is not None:
            expected[k] = expected.get(k, Decimal(0)) + (q or Decimal(0))
    assert one == expected


identifier_text = st.text(
    alphabet=st.sampled_from(list("0123456789-ab ") + ["\t", "\n", " ", " ", "　", "​", "\x1f"]),
    max_size=12,
)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), identifier_text), min_size=1, max_size=30))
def test_normalize_identifier_matches_split_and_strip(spark, values):
    from bodega.functions import normalize_identifier

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_identifier("v")).collect()]
    assert got == [None if v is None else v.split("-")[0].strip() for v in values]


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(list("ABCDEFG")), st.integers(min_value=0, max_value=5)), max_size=30),
    k=st.integers(min_value=1, max_value=6),
)
def test_top_k_equals_sorted_slice(spark, rows, k):
    from bodega.operators import top_k

    df = spark.createDataFrame(rows, "code string, q int")
    got = [(r.position, r.code, r.q) for r in top_k(df, [F.desc("q"), F.asc("code")], k).collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:k]
    assert got == [(i, c, q) for i, (c, q) in enumerate(want)]
