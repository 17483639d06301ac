"""The extract statement sent to an operational database returns the extract's rows.

The statement is run here by DuckDB over the same tables (in this process, as a
library call), and compared with the Spark extract.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bodega import jobs
from bodega.plans.params import ReturnsParams
from bodega.plans.returns_database import returns_extract_statement
from bodega.sources.tables import Tables

from .compare import assert_same_rows
from .conftest import duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statement_matches_spark_extract(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    params = jobs.resolve_params(Tables(spark, path))
    rows = duck_for(path).execute(returns_extract_statement(params)).fetchall()
    assert_same_rows(jobs.returns_extract(spark, path, params).collect(), rows)


def test_statement_rejects_non_guid_parameters():
    params = ReturnsParams(as_of=dt.date(2025, 12, 31), document_type="x' OR '1'='1", primary_warehouse="W1")
    with pytest.raises(ValueError):
        returns_extract_statement(params)
