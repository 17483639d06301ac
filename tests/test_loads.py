"""Loads into file tables: appends, failed loads, audits, partition replacement and reloads."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
import os

import pytest
from pyspark.sql import functions as F

from bodega import jobs
from bodega.plans import loads
from bodega.plans.params import ReturnsParams
from bodega.plans.returns import Dimensions
from bodega.sinks import versions
from bodega.sinks.files import append_table
from bodega.sources.tables import Tables

from .compare import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def given(spark, folder) -> ReturnsParams:
    """Parameters as a scheduled run would be given them."""
    return jobs.resolve_params(Tables(spark, folder))



def test_append_twice_and_audit(spark, folder, scratch):
    target = f"{scratch}/fact"
    fact = jobs.returns_fact(spark, folder).collect()
    audit = {r.stage: r.rows for r in jobs.returns_load(spark, folder, given(spark, folder), target=target).collect()}
    assert list(audit) == ["extract", "employee", "customer", "product"]
    assert audit["product"] == len(fact)
    assert audit["extract"] == jobs.returns_extract(spark, folder).count()
    assert_same_rows(spark.read.parquet(target).collect(), fact)
    jobs.returns_load(spark, folder, given(spark, folder), target=target)
    assert_same_rows(spark.read.parquet(target).collect(), fact + fact)
    recorded = spark.read.parquet(f"{target}_audit")
    assert recorded.count() == 8 and recorded.select("run_id").distinct().count() == 2


def test_failed_append_leaves_target_unchanged(spark, scratch):
    target = f"{scratch}/t"
    good = spark.range(40).select(F.col("id"), (F.col("id") * 2).alias("v"))
    append_table(good, target)
    bad = spark.range(40, 80, numPartitions=4).select(
        F.col("id"), F.when(F.col("id") == 79, F.raise_error(F.lit("row rejected"))).otherwise(F.col("id") * 2).alias("v")
    )
    with pytest.raises(Exception):
        append_table(bad, target)
    assert spark.read.parquet(target).count() == 40


def test_append_checks_column_names(spark, scratch):
    target = f"{scratch}/t"
    append_table(spark.range(3).select("id", F.lit(1).alias("v")), target)
    with pytest.raises(ValueError):
        append_table(spark.range(3).select("id", F.lit(1).alias("w")), target)
    append_table(spark.range(3).select(F.lit(1).alias("v"), "id"), target)
    assert sorted((r.id, r.v) for r in spark.read.parquet(target).collect()) == [(i, 1) for i in (0, 0, 1, 1, 2, 2)]


def test_empty_window_and_empty_products(spark, folder, scratch):
    audit = jobs.returns_load(spark, folder, replace(given(spark, folder), as_of=dt.date(1990, 1, 1)), target=f"{scratch}/a")
    assert {r.stage: r.rows for r in audit.collect()} == {"extract": 0, "employee": 0, "customer": 0, "product": 0}
    t = Tables(spark, folder)
    dims = Dimensions(t["dim_empleado"], t["dim_cliente"], t["dim_producto"].limit(0))
    extract = jobs.returns_extract(spark, folder)
    counts = {r.stage: r.rows for r in loads.returns_load(extract, dims, f"{scratch}/b").collect()}
    assert counts["product"] == 0 and counts["extract"] == extract.count() > 0


def test_empty_window_fact_keeps_columns(spark, folder):
    fact = jobs.returns_fact(spark, folder, ReturnsParams(as_of=dt.date(1990, 1, 1)))
    assert len(fact.columns) == 25 and fact.count() == 0


def test_partitioned_write_replaces_only_written_dates(spark, folder, scratch):
    target = f"{scratch}/p"
    fact = jobs.returns_fact(spark, folder)
    first = {r[0]: r[1] for r in loads.returns_fact_partitioned_write(fact, target).collect()}
    assert sum(first.values()) == fact.count()
    some_date = sorted(first)[0]
    one_day = fact.where(F.col("DevolucionFechaClave") == some_date).limit(1)
    loads.returns_fact_partitioned_write(one_day, target)
    after = {r[0]: r[1] for r in loads.rows_per_date(spark, target).collect()}
    assert after[some_date] == 1
    assert {k: v for k, v in after.items() if k != some_date} == {k: v for k, v in first.items() if k != some_date}


def test_window_reload_is_repeatable_and_clears_stale_dates(spark, folder, scratch):
    target = f"{scratch}/r"
    p = jobs.resolve_params(Tables(spark, folder))
    first_day, last_day = p.window_dates()
    fact = jobs.returns_fact(spark, folder, p)
    fresh_dates = {r[0] for r in fact.select("DevolucionFechaClave").distinct().collect()}
    window = loads.window_date_keys(first_day, last_day)
    stale = next(k for k in window if k not in fresh_dates)
    outside = int((first_day - dt.timedelta(days=3)).strftime("%Y%m%d"))
    template = fact.limit(1)
    seeded = template.withColumn("DevolucionFechaClave", F.lit(stale)).unionByName(
        template.withColumn("DevolucionFechaClave", F.lit(outside))
    )
    loads.returns_fact_partitioned_write(seeded, target)
    once = loads.returns_window_reload(fact, target, first_day, last_day).collect()
    twice = loads.returns_window_reload(fact, target, first_day, last_day).collect()
    assert_same_rows(once, twice)
    result = versions.read_current(spark, target)
    assert result.where(F.col("DevolucionFechaClave") == stale).count() == 0
    assert result.where(F.col("DevolucionFechaClave") == outside).count() == 1
    kept = result.where(F.col("DevolucionFechaClave") != outside).select(*fact.columns)
    assert_same_rows(kept.collect(), fact.collect())


def test_report_refresh_replaces_tables(spark, folder, scratch):
    target = f"{scratch}/reports"
    first = {r.report: r.rows for r in jobs.report_tables_refresh(spark, folder, target).collect()}
    second = {r.report: r.rows for r in jobs.report_tables_refresh(spark, folder, target).collect()}
    assert first == second
    assert first["price_vs_quantity"] == jobs.price_vs_quantity(spark, folder).count()
    for name in ["top_products_by_quantity", "top_products_by_average_sale", "calls_by_year", "price_vs_quantity"]:
        assert_same_rows(spark.read.parquet(f"{target}/{name}").collect(), getattr(jobs, name)(spark, folder).collect())


def test_jobs_on_tables_without_documents(spark, folder, scratch):
    """Empty header and line tables give empty results, not errors."""
    import shutil

    empty = f"{scratch}/empty"
    os.makedirs(empty)
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(folder, name), os.path.join(empty, name))
    for name in ("vista_documento", "vista_documento_detalle"):
        path = os.path.join(empty, f"{name}.parquet")
        os.remove(path)
        read = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).limit(0)
        read.coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        shutil.copy(f"{scratch}/{name}/{part}", path)
    assert jobs.returns_fact(spark, empty).count() == 0
    assert jobs.return_rate_by_product(spark, empty).where(F.col("sold") > 0).count() == 0
    assert jobs.returns_window_reload(spark, empty, ReturnsParams(document_type="T", primary_warehouse="W"), target=f"{scratch}/reload").count() == 0


def test_identity_column_is_filled_by_the_load(spark, folder, scratch):
    target = f"{scratch}/fact"
    fact = jobs.returns_fact(spark, folder)
    fact.limit(0).withColumn("DevolucionClave", F.lit(None).cast("bigint")).write.parquet(target)
    jobs.returns_load(spark, folder, given(spark, folder), target=target, identity_column="DevolucionClave")
    first_max = spark.read.parquet(target).agg(F.max("DevolucionClave")).first()[0]
    jobs.returns_load(spark, folder, given(spark, folder), target=target, identity_column="DevolucionClave")
    loaded = spark.read.parquet(target)
    n = fact.count()
    assert loaded.count() == 2 * n
    assert loaded.where(F.col("DevolucionClave").isNull()).count() == 0
    assert loaded.select("DevolucionClave").distinct().count() == 2 * n
    assert loaded.orderBy("DevolucionClave").limit(n).agg(F.max("DevolucionClave")).first()[0] == first_max
    assert_same_rows(loaded.drop("DevolucionClave").collect(), fact.collect() + fact.collect())


def test_failed_reload_leaves_target_unchanged(spark, folder, scratch):
    target = f"{scratch}/r"
    p = jobs.resolve_params(Tables(spark, folder))
    first_day, last_day = p.window_dates()
    fact = jobs.returns_fact(spark, folder, p)
    loads.returns_window_reload(fact, target, first_day, last_day)
    before = versions.read_current(spark, target).collect()
    broken = fact.repartition(4).withColumn(
        "DevolucionCantidad",
        F.when(F.col("DevolucionNumeroLinea") == 1, F.raise_error(F.lit("row rejected"))).otherwise(
            F.col("DevolucionCantidad")
        ),
    )
    with pytest.raises(Exception):
        loads.returns_window_reload(broken, target, first_day, last_day)
    assert_same_rows(versions.read_current(spark, target).collect(), before)


def test_reload_stopped_before_or_while_publishing_changes_nothing(spark, folder, scratch, monkeypatch):
    target, day = f"{scratch}/r", dt.date(2024, 5, 1)
    row = jobs.returns_fact(spark, folder).limit(1)

    def dated(*keys: int):
        return row.drop("DevolucionFechaClave").withColumn("DevolucionFechaClave", F.explode(F.array(*map(F.lit, keys))))

    def held() -> list[int]:
        return sorted(r[0] for r in versions.read_current(spark, target).select("DevolucionFechaClave").collect())

    loads.returns_window_reload(dated(20240430, 20240501), target, day - dt.timedelta(days=1), day)
    fresh = dated(20240501, 20240501, 20240502)
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            loads.returns_window_reload(fresh, target, day, day + dt.timedelta(days=1))
    assert held() == [20240430, 20240501]
    with open(f"{target}/_versions/0000000002", "w") as unfinished:
        unfinished.write("DevolucionFechaClave=20240501\trun=lost")
    assert held() == [20240430, 20240501]
    loads.returns_window_reload(fresh, target, day, day + dt.timedelta(days=1))
    assert held() == [20240430, 20240501, 20240501, 20240502]
    with pytest.raises(Exception, match="exist"):
        versions.publish(spark, target, 2, {})  # another run has published since
    # Dates without fresh rows are emptied, and a table may be left without any.
    assert loads.returns_window_reload(fresh.limit(0), target, day - dt.timedelta(days=1), day + dt.timedelta(days=1)).count() == 0
    assert versions.read_current(spark, target) is None


def test_each_choice_for_missing_values_is_loaded_and_reported(spark, folder, scratch):
    found = {(r.missing, r.column_name): (r["rows"], r.nulls) for r in jobs.returns_load_missing_choice(spark, folder).collect()}
    assert len(found) == 75
    for choice, job in (("null", "returns_fact"), ("fill", "returns_fact_fill_missing"), ("drop", "returns_fact_drop_incomplete")):
        fact = getattr(jobs, job)(spark, folder).toPandas()
        assert {c: found[choice, c] for c in fact.columns} == {c: (len(fact), int(fact[c].isna().sum())) for c in fact.columns}
    with pytest.raises(ValueError, match="missing"):
        loads.returns_load(None, None, f"{scratch}/none", missing="other")
    assert not os.path.exists(f"{scratch}/none")


def test_product_reports_read_only_the_staging_table(spark, folder, scratch):
    from bodega.plans import refresh
    from bodega.plans.sales import sales_with_products

    t = Tables(spark, folder)
    staging = f"{scratch}/staging"
    paired = sales_with_products(t["venta01"], t["producto"], how="left", matched_flag="_matched")
    paired.select("COD_PRODUC", "CANTIDAD", "VALORBASE", "DESCRIPCIO", "ESGRATUITO", "VENTA1", "_matched").write.parquet(
        staging
    )
    for df in refresh.product_reports(spark.read.parquet(staging), 5).values():
        assert all(staging in f for f in df.inputFiles())


def test_reading_a_date_range_prunes_partitions(spark, folder, scratch):
    import contextlib
    import io

    from bodega.plans import returns_reports

    target = f"{scratch}/p"
    fact = jobs.returns_fact(spark, folder)
    loads.returns_fact_partitioned_write(fact, target)
    keys = sorted(r[0] for r in fact.select("DevolucionFechaClave").distinct().collect())
    lo, hi = keys[0], keys[len(keys) // 2]
    def day(key: int) -> dt.date:
        return dt.date(key // 10000, key // 100 % 100, key % 100)

    part = loads.read_fact_dates(spark, target, day(lo), day(hi))
    assert part.columns == fact.columns
    assert_same_rows(part.collect(), fact.where(F.col("DevolucionFechaClave").between(lo, hi)).collect())
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        returns_reports.returns_by_month(part).explain("formatted")
    assert "PartitionFilters: [isnotnull(DevolucionFechaClave" in plan.getvalue()


def test_summaries_over_the_loaded_fact_table(spark, folder, scratch):
    target = f"{scratch}/fact"
    jobs.returns_load(spark, folder, given(spark, folder), target=target)
    for name in ("returns_by_month", "returns_by_employee", "top_customers_by_return_value"):
        job = getattr(jobs, name)
        assert_same_rows(job(spark, folder, fact_table=target).collect(), job(spark, folder).collect())


def test_load_into_a_named_table_takes_nothing_from_the_data(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    with pytest.raises(ValueError, match="document_type and primary_warehouse"):
        jobs.returns_load(spark, folder, target=f"{scratch}/fact")
    assert ReturnsParams(document_type="T", primary_warehouse="W").required().as_of == dt.date.today()


def test_unusable_audit_table_stops_the_load_first(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    spark.range(3).write.parquet(f"{scratch}/fact_audit")
    with pytest.raises(ValueError, match="audit table"):
        jobs.returns_load(spark, folder, given(spark, folder), target=f"{scratch}/fact")
    assert not os.path.exists(f"{scratch}/fact")


def test_missing_values_are_kept_filled_or_dropped(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    params = given(spark, folder)
    loaded = {}
    for missing in ("null", "fill", "drop"):
        jobs.returns_load(spark, folder, params, f"{scratch}/{missing}", missing=missing)
        loaded[missing] = spark.read.parquet(f"{scratch}/{missing}")
    text = [f.name for f in loaded["fill"].schema.fields if f.dataType.simpleString() == "string"]
    assert loaded["fill"].count() == loaded["null"].count()
    assert loaded["fill"].where(" or ".join(f"`{c}` is null" for c in text)).count() == 0
    assert loaded["drop"].count() == loaded["null"].na.drop().count()


def test_reconciliation_finds_doubled_and_missing_dates(spark, folder, scratch):
    params, key = given(spark, folder), "DevolucionFechaClave"
    fact = jobs.returns_fact(spark, folder, params)
    doubled, missing = [r[0] for r in fact.select(key).distinct().orderBy(key).limit(2).collect()]
    held = fact.where(F.col(key) != missing).union(fact.where(F.col(key) == doubled))
    held.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{scratch}/fact")
    found = {r[key]: r for r in jobs.returns_load_reconciliation(spark, folder, f"{scratch}/fact", params).collect()}
    rows = {r[key]: r["count"] for r in fact.groupBy(key).count().collect()}
    assert set(found) == set(rows)
    for date, r in found.items():
        times = 2 if date == doubled else 0 if date == missing else 1
        assert (r["loaded_rows"], r["fresh_rows"]) == (times * rows[date], rows[date])
        assert r["loaded_net_total"] == times * r["fresh_net_total"]
        assert r["missed_rows"] == (rows[date] if date == missing else 0)
        assert r["surplus_rows"] == (rows[date] if date == doubled else 0)
