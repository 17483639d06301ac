"""Plan shape: native operators only, no Cartesian products, filters at the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from bodega import jobs
from bodega.catalog import READ_JOBS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(READ_JOBS))
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    plan = _plan(READ_JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_window_filter_reaches_header_scan(spark, data_root):
    plan = _plan(jobs.returns_extract(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(FechaDocumento" in plan and "LessThanOrEqual(FechaDocumento" in plan


def test_top_k_is_a_bounded_take(spark, data_root):
    plan = _plan(jobs.top_products_by_quantity(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan
