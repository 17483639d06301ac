"""Every job that has a DuckDB statement returns the statement's rows, on the smallest
scale and on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from bodega.catalog import READ_JOBS, STATEMENTS

from .compare import assert_same_rows
from .conftest import duck_for

FOLDERS = ["sf0.001", "odd"]
NAMES = sorted(n for n in STATEMENTS if n in READ_JOBS)


@pytest.fixture(scope="module")
def ducks(data_root):
    return {f: duck_for(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, data_root, ducks, name, folder):
    path = os.path.join(data_root, folder)
    actual = READ_JOBS[name](spark, path).collect()
    expected = ducks[folder].execute(STATEMENTS[name]).fetchall()
    assert_same_rows(actual, expected)


def test_output_columns_and_types(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    fact = READ_JOBS["returns_fact"](spark, path)
    assert len(fact.columns) == 25
    assert dict(fact.dtypes)["DevolucionValorNetoTotal"] == "decimal(38,8)"
    assert dict(fact.dtypes)["DevolucionProductoClave"] == "bigint"
    assert READ_JOBS["returns_extract"](spark, path).columns[0] == "EmpresaClave"
    assert READ_JOBS["top_products_by_quantity"](spark, path).dtypes == [
        ("position", "int"),
        ("COD_PRODUC", "string"),
        ("DESCRIPCIO", "string"),
        ("CANTIDAD", "decimal(28,4)"),
        ("label", "string"),
    ]
