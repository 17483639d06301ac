"""Calls at the same time, on a few rows made up for the test."""

from __future__ import annotations

import datetime as dt

from bodega.plans.calls import calls_peak_by_day


def test_peak_counts_calls_past_midnight_and_leaves_out_bad_ones(spark):
    days = [(20240101 + i, dt.date(2024, 1, 1 + i)) for i in range(3)]
    calls = [
        (20240101, 100000, 60, "Contestada"),  # to 10:00:59
        (20240101, 100059, 10, "Contestada"),  # overlaps in one second
        (20240101, 100109, 10, "Contestada"),  # begins when the one before has ended
        (20240101, 235959, 3, "Contestada"),  # two seconds of the next date
        (20240102, 1, 5, "Contestada"),
        (20240102, 1, 5, "contestada"),
        (20240102, 6099, 5, "Contestada"),
        (20240102, 1, None, "Contestada"),
        (19000101, 1, 5, "Contestada"),
    ]
    kinds = ["FechaClave bigint", "HoraClave int", "DuracionSegundos int", "Estado string"]
    schema = ", ".join(f"AtencionTelefonica{k}" for k in kinds)
    found = calls_peak_by_day(spark.createDataFrame(calls, schema), spark.createDataFrame(days, "FechaClave bigint, Fecha date"))
    assert sorted(map(tuple, found.collect())) == [(20240101, 2, 100059), (20240102, 2, 1)]
