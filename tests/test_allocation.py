"""Returned units settled against sold ones, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from bodega.plans import allocation

LINES = "CodDocumentoDetalle string, CodDocumento string, CodProducto string, PrecioBrutoUnidad decimal(18,4), Cantidad decimal(18,4)"
HEADERS = "CodDocumento string, CodDocumentoTipo string, CodCuenta string, FechaDocumento timestamp_ntz"


def at(hours: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


def allocated(spark, lines, headers):
    found = allocation.returns_allocated_to_sales(
        spark.createDataFrame(lines, LINES).repartition(3), spark.createDataFrame(headers, HEADERS), "RET", "sale"
    )
    assert [t for _, t in found.dtypes] == ["string", "string", "decimal(18,4)", "decimal(38,8)"]
    return Counter(map(tuple, found.collect()))


def test_returns_take_the_oldest_units_left(spark):
    n = Decimal
    headers = [
        ("S1", "sale", "a", at(1)), ("S2", "SALE", "A", at(30)), ("S3", "sale", None, at(1)), ("S4", "sale", "A", at(90)),
        ("R1", "ret", "A", at(0)), ("R2", "Ret", "a", at(30)), ("R3", "ret", "A", at(99)), ("R4", "ret", None, at(99)),
    ]
    lines = [
        ("s1", "S1", "p", n(10), n(3)), ("s2", "s2", "p", None, n(2)), ("s3", "S3", "p", n(1), n(9)), ("s4", "S4", "p", n(7), n("1.5")),
        ("s5", "S1", "P", n(1), n(9)), ("s6", "S1", "p", n(1), n(-5)), ("s7", "S1", "p", n(1), None), ("s8", "none", "p", n(1), n(5)),
        ("r1", "R1", "p", n(10), n(1)), ("r2", "R2", "p", n(12), n(4)), ("r3", "R3", "p", n(7), n(4)), ("r4", "R4", "p", n(7), n(2)),
        ("r5", "R3", "p", n(7), n(0)), ("r6", "R3", "p", n(7), None),
    ]
    assert allocated(spark, lines, headers) == Counter(
        [
            ("r1", None, n(1), None),  # nothing was sold by then, and later sales don't make up for it
            ("r2", "s1", n(3), n(6)),
            ("r2", "s2", n(1), None),
            ("r3", "s2", n(1), None),
            ("r3", "s4", n("1.5"), n(0)),
            ("r3", None, n("1.5"), None),
            ("r4", None, n(2), None),
        ]
    )
    assert not allocated(spark, [], [])


@pytest.mark.parametrize("block", [3, allocation.BLOCK_LINES])
def test_busy_account_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(allocation, "BLOCK_LINES", block)
    dice = random.Random(block)
    kinds = [("sale", "ret")[dice.random() < 0.45] for _ in range(500)]
    headers = [(f"D{i}", kind, "A" if dice.random() < 0.8 else "b", at(dice.randint(0, 300))) for i, kind in enumerate(kinds)]
    units = [Decimal(dice.choice([1, 2, 5, 60])) + Decimal(dice.randint(0, 3)) / 4 for _ in kinds]
    lines = [(f"L{i:03}", f"D{i}", dice.choice("pq"), Decimal(dice.randint(1, 9)), units[i]) for i in range(500)]
    order = sorted(range(500), key=lambda i: (headers[i][3], lines[i][0]))
    left, expected = dict(enumerate(units)), Counter()
    for r in (i for i in order if kinds[i] == "ret"):
        for s in (i for i in order if kinds[i] == "sale"):
            same = headers[s][2] == headers[r][2] and lines[s][2] == lines[r][2] and headers[s][3] <= headers[r][3]
            if same and (taken := min(left[r], left[s])) > 0:
                left[r], left[s] = left[r] - taken, left[s] - taken
                expected[lines[r][0], lines[s][0], taken, taken * (lines[r][3] - lines[s][3])] += 1
        if left[r]:
            expected[lines[r][0], None, left[r], None] += 1
    assert allocated(spark, lines, headers) == expected
