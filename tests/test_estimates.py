"""Sketch estimates against exact answers computed by brute force."""

from __future__ import annotations

import math
import os

from bodega import jobs

from .conftest import duck_for


def test_distinct_customers_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = dict(
        ((y, m), (d, c))
        for y, m, d, c in duck_for(folder).execute(
            "SELECT year(FechaDocumento), month(FechaDocumento), count(*), count(DISTINCT upper(CodCuenta)) "
            "FROM vista_documento GROUP BY 1, 2"
        ).fetchall()
    )
    got = jobs.approx_distinct_customers_by_month(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        docs, distinct = exact[(r.year, r.month)]
        assert r.documents == docs
        if distinct < 100:
            assert r.customers == distinct
        else:
            assert abs(r.customers - distinct) <= 0.05 * distinct


def test_distinct_products_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "odd")
    exact = dict(
        (d, (n, c))
        for d, n, c in duck_for(folder).execute(
            "SELECT FECHA, count(*), count(DISTINCT COD_PRODUC) FROM venta01 WHERE FECHA IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = jobs.approx_distinct_products_by_day(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        lines, distinct = exact[r.FECHA]
        assert r.lines == lines
        assert r.products == distinct if distinct < 100 else abs(r.products - distinct) <= 0.05 * distinct


def test_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duck_for(folder)
    values = {}
    for y, m, v in con.execute(
        "SELECT year(FECHA), month(FECHA), VALORBASE FROM venta01 WHERE FECHA IS NOT NULL AND VALORBASE IS NOT NULL"
    ).fetchall():
        values.setdefault((y, m), []).append(v)
    for r in jobs.approx_value_quantiles_by_month(spark, folder).collect():
        vs = sorted(values[(r.year, r.month)])
        n = len(vs)
        assert r.values == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, f"{got} does not occur in {(r.year, r.month)}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, data_root):
    folder = os.path.join(data_root, "odd")
    con = duck_for(folder)
    n = con.execute("SELECT count(*) FROM venta01").fetchone()[0]
    exact = dict(con.execute("SELECT COD_PRODUC, count(*) FROM venta01 GROUP BY 1").fetchall())
    got = {r.COD_PRODUC: r.rows_estimate for r in jobs.approx_top_products(spark, folder).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001 * n


def test_price_quantity_fit_matches_least_squares(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    pts = duck_for(folder).execute(
        "SELECT CAST(p.VENTA1 AS DOUBLE), CAST(v.CANTIDAD AS DOUBLE) FROM venta01 v JOIN producto p "
        "ON v.COD_PRODUC = p.COD_PRODUC WHERE p.VENTA1 IS NOT NULL AND v.CANTIDAD IS NOT NULL"
    ).fetchall()
    n = len(pts)
    mx = sum(x for x, _ in pts) / n
    my = sum(y for _, y in pts) / n
    sxx = sum((x - mx) ** 2 for x, _ in pts)
    sxy = sum((x - mx) * (y - my) for x, y in pts)
    syy = sum((y - my) ** 2 for _, y in pts)
    slope = sxy / sxx
    r = jobs.price_quantity_fit(spark, folder).first()
    assert r.n == n
    assert math.isclose(r.slope, slope, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(r.intercept, my - slope * mx, rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(r.r2, sxy * sxy / (sxx * syy), rel_tol=1e-9, abs_tol=1e-12)


def test_price_quantity_fit_degenerate(spark):
    from bodega.plans.sales import price_quantity_fit

    sales = spark.createDataFrame([("A", 1.0), ("A", 2.0)], "COD_PRODUC string, CANTIDAD double")
    products = spark.createDataFrame([("A", "x", False, 5.0)], "COD_PRODUC string, DESCRIPCIO string, ESGRATUITO boolean, VENTA1 double")
    r = price_quantity_fit(sales, products).first()
    assert r.n == 2 and r.slope is None and r.r2 is None
    r0 = price_quantity_fit(sales.limit(0), products).first()
    assert r0.n == 0
