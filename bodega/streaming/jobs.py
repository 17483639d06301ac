"""Streaming jobs: the returns fact and running sales and calls totals as records arrive.

Each job runs a Structured Streaming query with a checkpoint in shared storage,
so a stopped or failed run resumes from the last committed micro-batch:

* the returns fact appends to a Parquet file sink, which records every committed
  batch in its own log; readers of the target see each batch once or not at all;
* running totals over a bounded set of groups (product codes, calendar years) are
  streaming aggregations whose state lives in the checkpoint's state store; each
  micro-batch writes the complete, current totals as a snapshot partition keyed
  by batch id, and readers take the latest snapshot;
* daily sales need an exact count of distinct receipts, which a streaming
  aggregation cannot keep, so they are kept as per-micro-batch partial aggregates
  at (day, receipt) grain, merged when read.

Both write through ``foreachBatch`` into a table partitioned by batch id: a
replayed batch overwrites its own partition, so restarts neither lose nor repeat
rows, and late records (a register upload dated weeks back) simply add to their
own day; nothing is dropped as late.

``trigger="available"`` processes everything present in micro-batches of at most
the source's files per trigger and stops (a scheduled catch-up run),
``trigger="once"`` processes everything present as a single micro-batch and
stops, and ``trigger=None`` keeps running. Daily partials can be compacted
(``compact_partials``) so reads stop growing with the stream's age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bodega.operators.aggregates import align_series
from bodega.operators.ordering import series_position
from bodega.plans.calls import ANSWERED, STATUS, UNANSWERED, calls_with_dates
from bodega.plans.params import ReturnsParams
from bodega.plans.returns import Dimensions, OperationalTables, returns_extract, returns_fact
from bodega.sinks.files import overwrite_partitions, path_exists

BATCH_COLUMN = "batch_id"


def _start(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    elif trigger is not None:
        raise ValueError(f"trigger must be 'available', 'once' or None, not {trigger!r}")
    return writer.start()


def _run(query: StreamingQuery, trigger: str | None) -> StreamingQuery:
    if trigger in ("available", "once"):
        query.awaitTermination()
    return query


def start_returns_fact(
    lines_stream: DataFrame,
    others: OperationalTables,
    dims: Dimensions,
    params: ReturnsParams,
    target: str,
    checkpoint: str,
    trigger: str | None = "available",
) -> StreamingQuery:
    """Turn streamed document lines into returns fact rows appended to the Parquet table ``target``.

    Headers, taxes, accounts, contacts and dimensions are read whole and joined
    to each micro-batch of lines (stream-static joins), with the same plan as the
    batch fact. ``params`` must be resolved.

    If ``others.headers`` is a stream as well, lines and headers may arrive in any order: both are
    kept in the join's state for good, and nothing is dropped as late. The state then grows
    with all lines, so keep it in the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    src = OperationalTables(
        lines=lines_stream, headers=others.headers, taxes=others.taxes, accounts=others.accounts, contacts=others.contacts
    )
    fact = returns_fact(returns_extract(src, params), dims)
    writer = fact.writeStream.format("parquet").option("path", target).outputMode("append")
    return _run(_start(writer, checkpoint, trigger), trigger)


def _partials_writer(partials_path: str, aggregate):
    def write(batch: DataFrame, batch_id: int) -> None:
        part = aggregate(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        overwrite_partitions(part, partials_path, BATCH_COLUMN)

    return write


def start_partials(
    stream: DataFrame, aggregate, partials_path: str, checkpoint: str, trigger: str | None = "available"
) -> StreamingQuery:
    """Write ``aggregate`` of every micro-batch of ``stream`` as one partition of ``partials_path``."""
    writer = stream.writeStream.foreachBatch(_partials_writer(partials_path, aggregate))
    return _run(_start(writer, checkpoint, trigger), trigger)


def _read_partials(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    return spark.read.schema(empty.schema).parquet(path) if path_exists(spark, path) else empty


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch_partition(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), path)

    return write


def _overwrite_batch_partition(df: DataFrame, path: str) -> None:
    overwrite_partitions(df, path, BATCH_COLUMN)


def start_snapshots(
    aggregated: DataFrame, snapshots_path: str, checkpoint: str, trigger: str | None = "available"
) -> StreamingQuery:
    """Run a streaming aggregation in complete mode, writing each batch's totals as a snapshot."""
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(snapshots_path))
    return _run(_start(writer, checkpoint, trigger), trigger)


def latest_snapshot(spark: SparkSession, snapshots_path: str, empty: DataFrame) -> DataFrame:
    """The totals of the last committed micro-batch (``empty`` before the first one)."""
    if not path_exists(spark, snapshots_path):
        return empty
    # A stream that has had no data leaves a folder without files, which has no schema of its own.
    columns = empty.withColumn(BATCH_COLUMN, F.lit(0).cast("bigint")).schema
    snapshots = spark.read.schema(columns).parquet(snapshots_path)
    last = snapshots.select(F.max(BATCH_COLUMN)).first()[0]
    return snapshots.where(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN)


# Running sales per product -------------------------------------------------------


def sales_by_product_partial(batch: DataFrame) -> DataFrame:
    """Per-batch partial totals per product code."""
    return batch.groupBy("COD_PRODUC").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("CANTIDAD").alias("quantity"),
        F.sum("VALORBASE").alias("value"),
        F.count("VALORBASE").alias("valued"),
    )


def sales_by_product_totals(sales: DataFrame) -> DataFrame:
    """Running totals per product code, as a streaming (or batch) aggregation."""
    return sales.groupBy("COD_PRODUC").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("CANTIDAD"), F.lit(0)).cast("decimal(28,4)").alias("quantity"),
        F.coalesce(F.sum("VALORBASE"), F.lit(0)).cast("decimal(28,4)").alias("value"),
        F.try_divide(F.sum("VALORBASE").cast("double"), F.count("VALORBASE").cast("double")).alias("mean_value"),
    )


def sales_by_product_current(partials: DataFrame) -> DataFrame:
    """Merge the partials into the current totals per product code."""
    return partials.groupBy("COD_PRODUC").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(28,4)").alias("quantity"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,4)").alias("value"),
        F.try_divide(F.sum("value").cast("double"), F.sum("valued").cast("double")).alias("mean_value"),
    )


# Running sales per day -----------------------------------------------------------


def daily_sales_partial(batch: DataFrame) -> DataFrame:
    """Per-batch partial totals per sale date and receipt, so receipts stay countable once."""
    return batch.groupBy("FECHA", "NUMERO").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("CANTIDAD").alias("quantity"), F.sum("VALORBASE").alias("value")
    )


def daily_sales_current(partials: DataFrame) -> DataFrame:
    """Merge the partials into the current totals per sale date (a null date is one group)."""
    return partials.groupBy("FECHA").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.countDistinct("NUMERO").alias("receipts"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(28,4)").alias("quantity"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(28,4)").alias("value"),
    )


# Running calls per year ----------------------------------------------------------


def calls_partial(dates: DataFrame):
    """Per-batch answered and unanswered counts per calendar year of the call's date key."""

    def aggregate(batch: DataFrame) -> DataFrame:
        return align_series(
            calls_with_dates(batch, dates), "Anio", STATUS, {ANSWERED: "answered", UNANSWERED: "unanswered"}
        )

    return aggregate


def calls_by_year_totals(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """Running answered and unanswered counts per year, as a streaming (or batch) aggregation."""
    return calls_partial(dates)(calls)


def positioned_years(totals: DataFrame) -> DataFrame:
    """Per-year totals numbered in year order (one row per year, so a bounded window)."""
    return series_position(totals, [F.asc("Anio")]).select(
        "position",
        F.col("Anio").cast("int").alias("year"),
        F.col("answered").cast("bigint"),
        F.col("unanswered").cast("bigint"),
    )


def calls_by_year_current(partials: DataFrame) -> DataFrame:
    """Merge the partials into answered and unanswered calls per year, positioned by year."""
    merged = partials.groupBy("Anio").agg(
        F.sum("answered").cast("bigint").alias("answered"), F.sum("unanswered").cast("bigint").alias("unanswered")
    )
    return series_position(merged, [F.asc("Anio")]).select(
        "position", F.col("Anio").cast("int").alias("year"), "answered", "unanswered"
    )


COMPACTED_COLUMN = "through_batch"


def _latest_compaction(spark: SparkSession, compacted_path: str | None) -> tuple[DataFrame | None, int | None]:
    if compacted_path is None or not path_exists(spark, compacted_path):
        return None, None
    compacted = spark.read.parquet(compacted_path)
    through = compacted.select(F.max(COMPACTED_COLUMN)).first()[0]
    if through is None:
        return None, None
    return compacted.where(F.col(COMPACTED_COLUMN) == F.lit(through)).drop(COMPACTED_COLUMN), int(through)


def partials_view(
    spark: SparkSession, partials_path: str, empty_partials: DataFrame, compacted_path: str | None = None
) -> DataFrame:
    """Every partial aggregate so far: the latest compaction plus the batches written after it."""
    partials = _read_partials(spark, partials_path, empty_partials.withColumn(BATCH_COLUMN, F.lit(0).cast("bigint")))
    base, through = _latest_compaction(spark, compacted_path)
    if base is None:
        return partials.drop(BATCH_COLUMN)
    recent = partials.where(F.col(BATCH_COLUMN) > F.lit(through)).drop(BATCH_COLUMN)
    return base.unionByName(recent)


def compact_partials(spark: SparkSession, partials_path: str, compacted_path: str, keys: list[str]) -> int | None:
    """Merge the partials written so far into one row per ``keys``; return the last batch merged.

    The merge (sums of every other column) of the previous compaction and the
    batches after it is written as a new partition of ``compacted_path`` named by
    the last batch it covers, swapped in at job commit. Readers use the newest
    partition and only the batches after it, so the read cost stops growing with
    the stream's age. Partials are never modified; a stopped compaction leaves the
    previous one in force.
    """
    if not path_exists(spark, partials_path):
        return None
    through = spark.read.parquet(partials_path).select(F.max(BATCH_COLUMN)).first()[0]
    if through is None:
        return None
    base, done = _latest_compaction(spark, compacted_path)
    if done is not None and done >= through:
        return done
    batches = spark.read.parquet(partials_path).where(F.col(BATCH_COLUMN) <= F.lit(through))
    if done is not None:
        batches = batches.where(F.col(BATCH_COLUMN) > F.lit(done))
    rows = batches.drop(BATCH_COLUMN) if base is None else base.unionByName(batches.drop(BATCH_COLUMN))
    sums = [F.sum(c).alias(c) for c in rows.columns if c not in keys]
    merged = rows.groupBy(*keys).agg(*sums).withColumn(COMPACTED_COLUMN, F.lit(int(through)).cast("bigint"))
    overwrite_partitions(merged, compacted_path, COMPACTED_COLUMN)
    return int(through)


def current_totals(
    spark: SparkSession, partials_path: str, empty_partials: DataFrame, merge, compacted_path: str | None = None
) -> DataFrame:
    """The running totals as of the last committed micro-batch."""
    return merge(partials_view(spark, partials_path, empty_partials, compacted_path))
