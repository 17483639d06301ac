"""JDBC helpers that can be checked without a database."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from bodega.sources.jdbc import Database, date_ranges, scan_cross_database


def test_qualified_name_must_name_a_known_database(spark):
    # Made-up connection details for the test; nothing is contacted.
    known = {"operational": Database("jdbc:example://operational-host/ops")}
    with pytest.raises(KeyError):
        scan_cross_database(spark, known, "warehouse.DimFecha")
    with pytest.raises(KeyError):
        scan_cross_database(spark, known, "DimFecha")


def test_date_ranges_cover_every_moment_once():
    first, last = dt.date(2024, 1, 30), dt.date(2024, 3, 2)
    for parts in (1, 3, 8, 100):
        ranges = [re.findall(r"DATE '([\d-]+)'", r) for r in date_ranges("t", first, last, parts)]
        assert ranges[0][0] == "2024-01-30" and ranges[-1][1] == "2024-03-03"
        assert all(a[1] == b[0] and a[0] < a[1] for a, b in zip(ranges, ranges[1:], strict=False))
