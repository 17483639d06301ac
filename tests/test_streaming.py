"""Streams fed one file at a time, stopped between arrivals and restarted from their
checkpoint, reach the batch result: nothing lost, nothing counted twice."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace

from bodega import jobs
from bodega.plans.params import ReturnsParams
from bodega.sources.tables import Tables, read_table
from bodega.streaming import jobs as stream_jobs
from bodega.streaming.sources import stream_table

from .compare import assert_same_rows


def _arrivals(spark, folder: str, name: str, pool: str, files: int) -> list[str]:
    """Write one table as ``files`` Parquet files under ``pool``; return their paths in order."""
    read_table(spark, folder, name).repartition(files).write.parquet(pool)
    return sorted(os.path.join(pool, f) for f in os.listdir(pool) if f.endswith(".parquet"))


def _arrive(path: str, stream_folder: str, name: str) -> None:
    target = os.path.join(stream_folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    shutil.copy(path, target)


def test_partials_resume_across_arrivals(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    staged = f"{scratch}/in"
    partials, checkpoint = f"{scratch}/partials", f"{scratch}/checkpoint"
    files = _arrivals(spark, src, "venta01", f"{scratch}/pool", 3)
    assert len(files) == 3
    for i, path in enumerate(files):
        _arrive(path, staged, "venta01")
        stream = stream_table(spark, staged, "venta01")
        stream_jobs.start_partials(stream, stream_jobs.sales_by_product_partial, partials, checkpoint, "available")
        assert spark.read.parquet(partials).select("batch_id").distinct().count() == i + 1
    current = stream_jobs.sales_by_product_current(spark.read.parquet(partials))
    assert_same_rows(current.collect(), jobs.sales_by_product(spark, src).collect())


def test_stateful_product_totals_resume_from_checkpoint(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    staged = f"{scratch}/in"
    snapshots, checkpoint = f"{scratch}/snapshots", f"{scratch}/checkpoint"
    empty = stream_jobs.sales_by_product_totals(read_table(spark, src, "venta01").limit(0))
    for path in _arrivals(spark, src, "venta01", f"{scratch}/pool", 4):
        _arrive(path, staged, "venta01")
        stream = stream_table(spark, staged, "venta01")
        stream_jobs.start_snapshots(stream_jobs.sales_by_product_totals(stream), snapshots, checkpoint, "available")
    current = stream_jobs.latest_snapshot(spark, snapshots, empty)
    assert_same_rows(current.collect(), jobs.sales_by_product(spark, src).collect())


def test_daily_partials_compaction_keeps_totals(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    staged = f"{scratch}/in"
    partials, checkpoint, compacted = f"{scratch}/partials", f"{scratch}/checkpoint", f"{scratch}/compacted"
    empty = stream_jobs.daily_sales_partial(read_table(spark, src, "venta01").limit(0))
    for step, path in enumerate(_arrivals(spark, src, "venta01", f"{scratch}/pool", 4)):
        _arrive(path, staged, "venta01")
        stream = stream_table(spark, staged, "venta01")
        stream_jobs.start_partials(stream, stream_jobs.daily_sales_partial, partials, checkpoint, "available")
        if step in (1, 2):
            assert stream_jobs.compact_partials(spark, partials, compacted, ["FECHA", "NUMERO"]) == step
    current = stream_jobs.current_totals(spark, partials, empty, stream_jobs.daily_sales_current, compacted)
    assert_same_rows(current.collect(), jobs.sales_by_day(spark, src).collect())


def test_daily_sales_and_calls_streams_match_batch(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    assert_same_rows(jobs.streaming_daily_sales(spark, src, f"{scratch}/d").collect(), jobs.sales_by_day(spark, src).collect())
    assert_same_rows(
        jobs.streaming_calls_by_year(spark, src, f"{scratch}/c").collect(), jobs.calls_by_year(spark, src).collect()
    )


def test_returns_fact_stream_resumes(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.01")
    staged = f"{scratch}/in"
    t = Tables(spark, src)
    params = ReturnsParams().resolved(t["vista_documento"])
    others = jobs._operational(t)
    dims = jobs._dimensions(t)
    target, checkpoint = f"{scratch}/fact", f"{scratch}/checkpoint"
    for path in _arrivals(spark, src, "vista_documento_detalle", f"{scratch}/pool", 3):
        _arrive(path, staged, "vista_documento_detalle")
        lines = stream_table(spark, staged, "vista_documento_detalle")
        stream_jobs.start_returns_fact(lines, others, dims, params, target, checkpoint, "available")
    lines = stream_table(spark, staged, "vista_documento_detalle")
    stream_jobs.start_returns_fact(lines, others, dims, params, target, checkpoint, "available")
    assert_same_rows(spark.read.parquet(target).collect(), jobs.returns_fact(spark, src, params).collect())


def test_batch_failing_after_its_write_is_replayed_once(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    staged = f"{scratch}/in"
    partials, checkpoint = f"{scratch}/partials", f"{scratch}/checkpoint"
    for path in _arrivals(spark, src, "venta01", f"{scratch}/pool", 2):
        _arrive(path, staged, "venta01")
    write = stream_jobs._partials_writer(partials, stream_jobs.sales_by_product_partial)
    failed = []

    def crash_after_first_write(batch, batch_id):
        write(batch, batch_id)
        if not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped after writing, before the batch commit")

    stream = stream_table(spark, staged, "venta01")
    query = (
        stream.writeStream.foreachBatch(crash_after_first_write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert failed
    stream = stream_table(spark, staged, "venta01")
    stream_jobs.start_partials(stream, stream_jobs.sales_by_product_partial, partials, checkpoint, "available")
    current = stream_jobs.sales_by_product_current(spark.read.parquet(partials))
    assert_same_rows(current.collect(), jobs.sales_by_product(spark, src).collect())


def test_lines_and_headers_wait_for_each_other(spark, data_root, scratch):
    src, staged = os.path.join(data_root, "sf0.001"), f"{scratch}/in"
    t = Tables(spark, src)
    params = ReturnsParams().resolved(t["vista_documento"])
    lines, headers = (
        [(path, name) for path in _arrivals(spark, src, name, f"{scratch}/pool-{name}", 2)]
        for name in ("vista_documento_detalle", "vista_documento")
    )
    for folder in ("vista_documento_detalle", "vista_documento"):
        os.makedirs(f"{staged}/{folder}.parquet")
    # Some lines come before any header, and some headers before their lines.
    for path, name in (lines[0], headers[0], headers[1], lines[1]):
        _arrive(path, staged, name)
        others = replace(jobs._operational(t), headers=stream_table(spark, staged, "vista_documento"))
        stream = stream_table(spark, staged, "vista_documento_detalle")
        stream_jobs.start_returns_fact(stream, others, jobs._dimensions(t), params, f"{scratch}/fact", f"{scratch}/checkpoint", "available")
    found = spark.read.parquet(f"{scratch}/fact").collect()
    assert found
    assert_same_rows(found, jobs.returns_fact(spark, src, params).collect())
