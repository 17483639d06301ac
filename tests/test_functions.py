"""Column functions on small rows built here, including null and boundary values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bodega.functions import (
    company_key,
    date_key,
    decode_payment,
    decode_status,
    line_total,
    net_line_total,
    net_unit_value,
    normalize_identifier,
    product_label,
    time_key,
    vat_class,
)
from bodega.functions.dates import key_year_month
from bodega.operators.filters import trailing_months_predicate


def test_company_key(spark):
    df = spark.createDataFrame([("W1",), ("w1",), ("W2",), (None,)], "w string")
    got = [r[0] for r in df.select(company_key("w", "W1")).collect()]
    assert got == [1, 1, 2, 2]


def test_decode_status_and_payment(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 0, 9]] + [(None,)], "c int")
    status = [r[0] for r in df.select(decode_status("c")).collect()]
    assert status == [
        "Borrador",
        "En Espera",
        "Finalizado",
        "Cancelado",
        "Anulado",
        "No procesado",
        "No procesado",
        "No procesado",
        "No procesado",
    ]
    pay = [r[0] for r in df.select(decode_payment("c")).collect()]
    assert pay[:3] == ["Contado", "Credito", "Sin forma pago"] and pay[-1] == "Sin forma pago"


def test_vat_class(spark):
    df = spark.createDataFrame([(Decimal("0"),), (Decimal("19"),), (Decimal("-1"),), (None,)], "r decimal(9,4)")
    assert [r[0] for r in df.select(vat_class("r")).collect()] == ["Excento", "Gravado", "Excluido", "Excluido"]


def test_amounts_exact_and_null(spark):
    schema = "q decimal(18,4), cost decimal(18,4), gross decimal(18,4), vat decimal(18,4)"
    df = spark.createDataFrame(
        [(Decimal(3), Decimal(60), Decimal(90), Decimal("17.10")), (Decimal(3), Decimal(60), Decimal(90), None)], schema
    )
    out = df.select(
        net_unit_value("gross", "vat").alias("nu"),
        line_total("q", "cost").alias("cost_total"),
        line_total("q", "gross").alias("gross_total"),
        net_line_total("q", "gross", "vat").alias("net_total"),
    )
    assert dict(out.dtypes)["net_total"] == "decimal(38,8)"
    assert dict(out.dtypes)["nu"] == "decimal(19,4)"
    first, second = out.collect()
    assert first.nu == Decimal("107.10") and first.cost_total == Decimal(180) and first.net_total == Decimal("321.30")
    assert second.nu is None and second.net_total is None and second.gross_total == Decimal(270)


def test_window_bounds_and_clamping(spark):
    rows = [
        (dt.datetime(2000, 2, 28, 23, 59, 59),),
        (dt.datetime(2000, 2, 29, 0, 0, 0),),
        (dt.datetime(2000, 8, 31, 23, 59, 59),),
        (dt.datetime(2000, 8, 31, 23, 59, 59, 500000),),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r[0] for r in df.select(trailing_months_predicate("ts", dt.date(2000, 8, 31), 6)).collect()]
    assert got == [False, True, True, False]


def test_date_and_time_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2000, 3, 5, 0, 7, 9, 900000),)], "ts timestamp_ntz")
    r = df.select(date_key("ts").alias("d"), time_key("ts").alias("t")).first()
    assert (r.d, r.t) == (20000305, 709)
    y, m = key_year_month(F.lit(20251231))
    assert spark.range(1).select(y, m).first() == (2025, 12)


def test_normalize_identifier(spark):
    # Identification numbers made up for the test, typed the ways accounts hold them.
    values = [" 900123 -4", "900123", "1-2-3", "-5", "\t77 ", "　860514327 -1 ", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_identifier("v")).collect()]
    assert got == ["900123", "900123", "1", "", "77", "860514327", "", None]


def test_product_label(spark):
    df = spark.createDataFrame([("000001", "FRÍJOL X 3KG")], "c string, d string")
    assert df.select(product_label("c", "d")).first()[0] == "000001 - FRÍJOL X 3KG"


def test_shift_months_keeps_day_unless_month_is_shorter(spark):
    from bodega.functions import shift_months

    r = spark.range(1).select(
        shift_months(dt.date(2001, 2, 28), -6).alias("a"), shift_months(dt.date(2000, 8, 31), -6).alias("b")
    ).first()
    assert (r.a, r.b) == (dt.date(2000, 8, 28), dt.date(2000, 2, 29))


def test_window_dates_match_spark_month_shift(spark):
    from bodega.functions import shift_months
    from bodega.plans.params import ReturnsParams

    for as_of, months in [(dt.date(2000, 8, 31), 6), (dt.date(2025, 12, 31), 6), (dt.date(2024, 3, 31), 1), (dt.date(2025, 1, 15), 13)]:
        first, last = ReturnsParams(as_of=as_of, months=months).window_dates()
        assert last == as_of
        assert first == spark.range(1).select(shift_months(as_of, -months)).first()[0]
    assert ReturnsParams().window_dates() == (None, None)
