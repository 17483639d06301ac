"""Refreshing the warehouse dimensions, on rows made up here and on the test tables."""

from __future__ import annotations

import os

import pytest

from bodega import jobs
from bodega.plans import dimensions
from bodega.sinks import versions
from bodega.sources.tables import Tables


def tables(spark) -> tuple[dict, dict]:
    ids = [" 12-3", "12", "\t77 -1", "-5", "", None, "99", "Ab", "ab"]
    sources = {
        "cuenta": spark.createDataFrame([(str(i), n) for i, n in enumerate(ids)], "CodCuenta string, NumeroIdentificacion string"),
        "contacto": spark.createDataFrame([("a", "7"), ("b", "7 "), ("c", None)], "CodContacto string, NumeroIdentificacion string"),
        "producto": spark.createDataFrame([(f"{i % 50:03}",) for i in range(200)], "COD_PRODUC string").repartition(7),
    }
    held = {
        "dim_cliente": spark.createDataFrame([(2**60, "99"), (5, "99"), (6, "ab")], "ClienteClave long, ClienteClaveAlterna string"),
        "dim_empleado": spark.createDataFrame([(1, None), (2, "7 ")], "EmpleadoClave long, EmpleadoClaveAlterna string"),
        "dim_producto": spark.createDataFrame([], "ProductoClave long, ProductoClaveAlterna string, note string"),
    }
    return sources, held


def test_missing_members_get_keys_of_their_own(spark, scratch, monkeypatch):
    sources, held = tables(spark)
    with monkeypatch.context() as stopped:
        stopped.setattr(dimensions, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            dimensions.refresh_dimensions(spark, sources, held, scratch)
    assert versions.current_version(spark, scratch) == (0, {})
    added = dimensions.refresh_dimensions(spark, sources, held, scratch).collect()
    keys = {(r.dimension, r.business_key) for r in added}
    assert keys == {("dim_cliente", k) for k in ("12", "77", "Ab")} | {("dim_empleado", "7")} | {("dim_producto", f"{i:03}") for i in range(50)}
    assert len(added) == len(keys)
    for name, d in dimensions.dimensions().items():
        now = dimensions.read_dimension(spark, scratch, name)
        fresh = {(r.surrogate_key, r.business_key) for r in added if r.dimension == name}
        rows = [(r[d.surrogate], r[d.business]) for r in now.collect()]
        assert set(rows) == fresh | {(r[0], r[1]) for r in held[name].collect()}
        assert len({key for key, _ in rows}) == len(rows)
    assert dimensions.refresh_dimensions(spark, sources, held, scratch).count() == 0


def test_returns_find_every_refreshed_key(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    assert jobs.warehouse_dimensions_refresh(spark, folder, scratch).count() > 0
    products = dimensions.read_dimension(spark, scratch, "dim_producto")
    catalogue = Tables(spark, folder)["producto"].where("COD_PRODUC <> ''")
    assert catalogue.join(products, catalogue["COD_PRODUC"] == products["ProductoClaveAlterna"], "left_anti").count() == 0
    assert jobs.warehouse_dimensions_refresh(spark, folder, scratch).count() == 0
