"""Unusual days, forecasts, value classes, mistyped accounts and the sales load, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest

from bodega import jobs
from bodega.plans import accounts, demand, sales_load

SALES = "NUMERO string, FECHA date, COD_PRODUC string, CANTIDAD decimal(18,4), VALORBASE decimal(18,4)"
START = dt.date(2024, 1, 1)


def sold(spark, rows):
    """Sales of ``(day, code, quantity)``, each worth twice its quantity."""
    given = [("1", None if d is None else START + dt.timedelta(d), c, q, q and 2 * q) for d, c, q in rows]
    return spark.createDataFrame(given, SALES).repartition(3)


def test_outlier_days_equal_brute_force(spark):
    dice = random.Random(5)
    rows = [(d, "busy", Decimal(dice.choice([8, 9, 10, 11, 12]))) for d in range(61) if d not in (20, 21)] + [(30, "busy", Decimal(90))]
    rows += [(d, "rare", Decimal(3)) for d in (0, 9, 40)] + [(d, "half", Decimal(d) / 4) for d in range(0, 40, 2)]
    rows += [(None, "busy", Decimal(900)), (3, "", Decimal(1)), (3, None, Decimal(1)), (5, "busy", None)]
    units = defaultdict(Counter)
    for d, code, q in rows:
        if d is not None and code:
            units[code][d] += q or 0
    expected = set()
    for code, days in units.items():
        every = {d: Decimal(days[d]) for d in range(min(days), max(days) + 1)}
        usual = median(every.values())
        apart = median(abs(x - usual) for x in every.values())
        expected |= {(code, START + dt.timedelta(d), x, usual, apart) for d, x in every.items() if apart and abs(x - usual) > 5 * apart}
    assert {START + dt.timedelta(d) for d in (20, 21, 30)} <= {e[1] for e in expected}
    assert {tuple(r) for r in demand.sales_outlier_days(sold(spark, rows)).collect()} == expected
    assert demand.sales_outlier_days(sold(spark, [])).count() == 0


def test_forecast_learns_only_from_earlier_sales(spark):
    first = START + dt.timedelta(28 * 4)
    rows = [(28 * p + 3, "steady", Decimal(q)) for p, q in enumerate([5, 7, 6, 40])] + [(100, "new", Decimal(-4)), (2, "gone", Decimal(9))]
    later = [(28 * 4, "steady", Decimal(11)), (28 * 4 + 27, "later", Decimal(1)), (28 * 4 + 28, "steady", Decimal(99))]
    forecasts = [demand.product_demand_forecast(sold(spark, given), first).collect() for given in (rows, rows + later)]
    assert {r[0]: (r[1], r[2]) for r in forecasts[1]} == {"steady": (11, 6.5), "new": (0, 0.0), "gone": (0, 0.0)}
    assert {(r[0], r[2]) for r in forecasts[0]} == {(r[0], r[2]) for r in forecasts[1]}
    assert demand.product_demand_forecast(sold(spark, [])).count() == 0


def test_forecast_beats_plain_guesses(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/venta01.parquet")
    found = demand.product_demand_forecast(table).collect()
    last = table.selectExpr("max(FECHA)").first()[0] - dt.timedelta(27)
    before = table.where((table["FECHA"] < last) & (table["FECHA"] >= last - dt.timedelta(28)))
    recent = {r[0]: float(r[1] or 0) for r in before.groupBy("COD_PRODUC").agg({"CANTIDAD": "sum"}).collect()}
    missed = sum(abs(r["forecast"] - float(r["units_sold"])) for r in found)
    assert missed < sum(abs(recent.get(r["product_code"], 0) - float(r["units_sold"])) for r in found)
    assert missed < sum(abs(float(r["units_sold"])) for r in found)


def test_classes_by_value(spark):
    rows = [(0, "a", Decimal(40)), (1, "b", Decimal(30)), (1, "é", Decimal(10)), (2, "c", Decimal(10)), (3, "d", Decimal(10)), (4, "z", None), (5, "y", Decimal(-1))]
    found = {r["product_code"]: (r["rank"], r["cumulative_share"], r["class"]) for r in demand.product_abc_classes(sold(spark, rows)).collect()}
    assert found == {
        "a": (1, 0.4, "A"), "b": (2, 0.7, "A"), "c": (3, 0.8, "A"), "d": (4, 0.9, "B"), "é": (5, 1.0, "B"),
        "z": (None, None, "C"), "y": (None, None, "C"),
    }


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) < 2 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("letters", ["01", "0123é"])
def test_mistyped_accounts_equal_all_pairs(spark, letters):
    dice = random.Random(len(letters))
    numbers = ["".join(dice.choice(letters) for _ in range(dice.randint(1, 12))) for _ in range(120)] + [None, "", "-5", " 12 -3", "12", "\t12", "21"]
    rows = [(f"{'cC'[i % 2]}{i:03}", number) for i, number in enumerate(numbers)]
    plain = [number and number.split("-")[0].strip() for number in numbers]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if plain[i] and plain[j] and group[i] != group[j] and one_error(plain[i], plain[j]):
                group = [group[j] if g == group[i] else g for g in group]
    expected = {
        (code, plain[i], min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]), group.count(group[i])) for i, (code, _) in enumerate(rows)
    }
    found = accounts.accounts_probably_same(spark.createDataFrame(rows, "CodCuenta string, NumeroIdentificacion string").repartition(3))
    assert {tuple(r) for r in found.collect()} == expected and 1 < len({e[2] for e in expected}) < len(rows)


def test_sales_load_replaces_both_tables_together(spark, scratch, monkeypatch):
    sales = sold(spark, [(0, "a", Decimal(1)), (0, "a", Decimal(1)), (1, "A", None), (9, "a", Decimal(2)), (None, "b", Decimal(3))])
    calendar = spark.createDataFrame([(7, START), (5, START), (6, START + dt.timedelta(1))], "FechaClave long, Fecha date")
    products = spark.createDataFrame([(3, "a"), (2, "a"), (4, "b")], "ProductoClave long, ProductoClaveAlterna string")
    for _ in range(2):
        found = sales_load.sales_fact_load(spark, sales, calendar, products, f"{scratch}/sales").collect()
        assert Counter((r["product_code"], r["date_key"], r["product_key"], r["problem"]) for r in found) == Counter(
            {("a", 5, 2, None): 2, ("A", 6, None, "product"): 1, ("a", None, 2, "date"): 1, ("b", None, 4, "date"): 1}
        )
        assert sales_load.read_sales(spark, f"{scratch}/sales").count() == 2
        assert sales_load.read_sales(spark, f"{scratch}/sales", sales_load.SET_ASIDE).count() == 3

    def stopped(*_):
        raise RuntimeError("stopped before the new version is published")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(sales_load, "publish", stopped)
        sales_load.sales_fact_load(spark, sales.limit(0), calendar, products, f"{scratch}/sales")
    assert sales_load.read_sales(spark, f"{scratch}/sales").count() == 2
    assert sales_load.sales_fact_load(spark, sales.limit(0), calendar, products, f"{scratch}/sales").count() == 0


def test_sales_load_has_every_record(spark, data_root):
    folder = f"{data_root}/odd"
    assert jobs.sales_fact_load(spark, folder).count() == spark.read.parquet(f"{folder}/venta01.parquet").count()
