"""Returns traced to sales, spells of activity and products bought together, on rows made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from bodega.plans import baskets, matching

LINES = "CodDocumentoDetalle string, CodDocumento string, CodProducto string, PrecioBrutoUnidad decimal(18,4)"
HEADERS = "CodDocumento string, CodDocumentoTipo string, CodCuenta string, FechaDocumento timestamp_ntz"


def at(hours: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


def test_returns_take_the_last_sale_of_account_and_product(spark):
    headers = [
        ("S1", "sale", "a", at(1)), ("S2", "SALE", "A", at(30)), ("S3", "sale", "A", at(30)), ("S4", "sale", None, at(2)),
        ("s5", "sale", "b", at(80)), ("R1", "ret", "A", at(30)), ("R2", "Ret", "a", at(29)), ("R3", "ret", "A", at(500)),
        ("R4", "ret", None, at(90)), ("R5", "ret", "B", at(79)), ("R6", "ret", "a", None), ("Q1", "quote", "A", at(40)),
    ]
    price = Decimal("2.5")
    lines = [
        ("l1", "S1", "p", Decimal(1)), ("l2", "S2", "p", Decimal(2)), ("L3", "s3", "p", None), ("l4", "S4", "p", Decimal(4)),
        ("l5", "S5", "p", Decimal(5)), ("l6", "S1", "P", Decimal(6)), ("l7", "Q1", "p", Decimal(7)), ("l8", "none", "p", Decimal(8)),
        *((f"r{i}", f"R{i}", "p", price) for i in range(1, 7)), ("r7", "r3", "P", price), ("r8", "R3", None, price),
    ]
    found = matching.returns_matched_to_sales(
        spark.createDataFrame(lines, LINES).repartition(3), spark.createDataFrame(headers, HEADERS), "RET", "sale"
    )
    assert dict(found.dtypes)["price_difference"] == "decimal(19,4)"
    assert {tuple(r) for r in found.collect()} == {
        ("r1", at(30), "L3", at(30), None),  # the sale of that moment with the greatest id
        ("r2", at(29), "l1", at(1), Decimal("1.5")),
        ("r3", at(500), "L3", at(30), None),
        ("r4", at(90), None, None, None),
        ("r5", at(79), None, None, None),
        ("r6", None, None, None, None),
        ("r7", at(500), "l6", at(1), Decimal("-3.5")),
        ("r8", at(500), None, None, None),
    }


def test_returns_of_one_busy_account_equal_brute_force(spark):
    dice = random.Random(2)
    kinds = [("sale", "ret")[dice.random() < 0.3] for _ in range(600)]
    headers = [(f"D{i}", kind, "A" if dice.random() < 0.8 else "b", at(dice.randint(0, 300))) for i, kind in enumerate(kinds)]
    lines = [(f"L{i:03}", f"D{i}", dice.choice("pq"), Decimal(dice.randint(1, 9))) for i in range(600)]
    expected = set()
    for (line, _, product, price), (_, kind, account, time) in zip(lines, headers, strict=True):
        if kind == "ret":
            sales = [(h[3], l[0], l[3]) for l, h in zip(lines, headers, strict=True) if h[1:3] == ("sale", account) and l[2] == product and h[3] <= time]
            sale = max(sales, default=None)
            expected.add((line, time, *((sale[1], sale[0], price - sale[2]) if sale else (None,) * 3)))
    found = matching.returns_matched_to_sales(spark.createDataFrame(lines, LINES), spark.createDataFrame(headers, HEADERS), "ret", "sale")
    assert {tuple(r) for r in found.collect()} == expected


def test_spells_end_after_quiet_days(spark):
    days = {"a": [0, 0, 5, 14, 24, 60], "b": [3]}
    headers = [(f"{name}{i}", "sale", name, at(24 * d + 23 * (i % 2))) for name, of in days.items() for i, d in enumerate(of)]
    headers += [("x", "sale", None, at(0)), ("x", "sale", "A", None), ("x", "ret", "a", at(24 * 30))]
    amounts = "CodDocumento string, Cantidad decimal(18,4), PrecioBrutoUnidad decimal(18,4), IvaUnidad decimal(18,4)"
    two, three = Decimal(2), Decimal(3)
    lines = [("A0", two, three, two), ("a0", two, three, None), ("a3", three, three, two), ("b0", None, two, two), ("x", two, two, two)]
    lines = spark.createDataFrame(lines, amounts)
    found = matching.customer_activity_spells(spark.createDataFrame(headers, HEADERS), lines, "SALE", gap_days=10)
    day = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(61)]
    assert {tuple(r) for r in found.collect()} == {
        ("A", 1, day[0], day[14], 4, 25, True),
        ("A", 2, day[24], day[24], 1, 0, True),
        ("A", 3, day[60], day[60], 1, 0, False),
        ("B", 1, day[3], day[3], 1, 0, True),
    }
    assert matching.customer_activity_spells(spark.createDataFrame([], HEADERS), lines, None).count() == 0


def test_pairs_of_long_and_short_receipts_equal_brute_force(spark):
    dice = random.Random(4)
    receipts = {f"r{i}": [f"p{dice.randint(0, 12):02}" for _ in range(dice.randint(1, 6))] for i in range(60)}
    receipts["long"] = [f"p{i:02}" for i in range(3 * baskets.BLOCK)]
    receipts["odd"] = ["é", "Z", "é", "", None]
    rows = [(number, code) for number, codes in receipts.items() for code in codes] + [(None, "p01"), (None, "p02"), ("empty", "")]
    sales = spark.createDataFrame(rows, "NUMERO string, COD_PRODUC string").repartition(4)
    for share in (Decimal("0.05"), Decimal("0.0001")):
        bought, pairs, total = Counter(), Counter(), len(receipts)
        for codes in receipts.values():
            kept = sorted({c for c in codes if c})
            bought.update(kept)
            pairs.update(itertools.combinations(kept, 2))
        expected = {(a, b, n, round(n * total / (bought[a] * bought[b]), 9)) for (a, b), n in pairs.items() if n >= share * total}
        found = baskets.products_bought_together(sales, share).collect()
        assert {(a, b, n, round(lift, 9)) for a, b, n, lift in found} == expected and len(found) == len(expected)
