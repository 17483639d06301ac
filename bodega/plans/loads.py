"""Loading the returns fact into the warehouse, with audits and re-runnable windows.

``returns_load`` appends the fact to a target table in one commit and reports the
row count after the extract and after each lookup. The counts are observed while
the load itself runs (``DataFrame.observe``), so the audit costs no extra pass;
when Spark prunes a stage the observation cannot report (an empty product
dimension removes the branch), that stage is counted with a query instead.

``returns_fact_partitioned_write`` writes the fact partitioned by date key, swapping
whole date partitions in at job commit. ``returns_window_reload`` replaces the rows for
every date of the run's window by publishing a new version of the table in one step.
Repeating either, or restarting a run that stopped mid-write, gives the same target.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from bodega.operators.missing import drop_incomplete_rows, fill_missing, nan_to_null
from bodega.plans.returns import (
    FACT_COLUMNS,
    Dimensions,
    lookup_customer,
    lookup_employee,
    lookup_product,
    shape_fact,
    with_time_keys,
)
from bodega.sinks import versions
from bodega.sinks.files import append_table, check_target_columns, existing_schema, overwrite_partitions, replace_partitions

STAGES = ["extract", "employee", "customer", "product"]
AUDIT_SCHEMA = StructType([StructField("stage", StringType(), False), StructField("rows", LongType(), False)])
RECORD_COLUMNS = ["run_id", "loaded_at", "target", "stage", "rows"]
# What to do with missing values on the way into the target.
MISSING = {"null": nan_to_null, "fill": fill_missing, "drop": drop_incomplete_rows}
PARTITION_COLUMN = "DevolucionFechaClave"


def load_with_audit(extract: DataFrame, dims: Dimensions, write) -> dict[str, int]:
    """Build the fact from ``extract``, pass it to ``write``, and return each stage's row count."""
    obs = {s: Observation(f"{s}-{uuid.uuid4().hex[:8]}") for s in STAGES}

    def rows():
        return F.count(F.lit(1)).alias("rows")

    e = extract.observe(obs["extract"], rows())
    emp = lookup_employee(with_time_keys(e), dims.employees).observe(obs["employee"], rows())
    cus = lookup_customer(emp, dims.customers).observe(obs["customer"], rows())
    prod = lookup_product(cus, dims.products).observe(obs["product"], rows())
    write(shape_fact(prod))
    frames = {"extract": extract, "employee": emp, "customer": cus, "product": prod}
    counts: dict[str, int] = {}
    for name in STAGES:
        try:
            counts[name] = int(obs[name].get["rows"])
        except Exception:
            counts[name] = frames[name].count()
    return counts


def audit_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The audit as a table: one row per stage with its count."""
    return spark.createDataFrame([(s, int(counts[s])) for s in STAGES], AUDIT_SCHEMA)


def returns_load(
    extract: DataFrame,
    dims: Dimensions,
    target: str,
    audit_table: str | None = None,
    identity_column: str | None = None,
    missing: str = "null",
) -> DataFrame:
    """Append the returns fact to the table at ``target`` in one commit; return the stage counts.

    Columns are matched to the target's by name before any task runs. If any task
    fails for good, the job aborts and the target keeps exactly its earlier rows.
    Running the load twice appends the same rows twice, as an append should.
    After a successful load the counts are also appended, with the run's id and
    time, to ``audit_table`` (by default a table named after the target with an
    ``_audit`` suffix). A target with an identity column names it in
    ``identity_column``; the load fills it for the new rows. ``missing`` is one of
    ``MISSING``: keep nulls, fill text with a blank, or drop incomplete rows.

    An audit table of other columns stops the job before any row is added. Once the
    fact is committed, a failing audit gives a warning and not an error, since a retry
    would load the rows twice.
    """
    if missing not in MISSING:
        raise ValueError(f"missing must be one of {', '.join(MISSING)}, not {missing!r}")
    spark, prepare = extract.sparkSession, MISSING[missing]
    audit_table = audit_table or f"{target.rstrip('/')}_audit"
    there = existing_schema(spark, audit_table)
    if there is not None and set(there.names) != set(RECORD_COLUMNS):
        raise ValueError(f"the audit table {audit_table} has columns {there.names}, not {RECORD_COLUMNS}")
    counts = load_with_audit(extract, dims, lambda fact: append_table(prepare(fact), target, identity_column))
    audit = audit_frame(spark, counts)
    record = audit.select(
        F.lit(uuid.uuid4().hex).alias("run_id"),
        F.current_timestamp().alias("loaded_at"),
        F.lit(target).alias("target"),
        "stage",
        "rows",
    )
    try:
        append_table(record, audit_table)
    except Exception as error:
        warnings.warn(f"the load is committed, its audit is not: {error}", stacklevel=2)
    return audit


def window_date_keys(first_day: dt.date | None, last_day: dt.date | None) -> list[int]:
    """Date keys of every calendar day from ``first_day`` to ``last_day`` inclusive."""
    if first_day is None or last_day is None:
        return []
    n = (last_day - first_day).days
    return [int((first_day + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range(n + 1)]


ROWS_PER_DATE_SCHEMA = StructType(
    [StructField(PARTITION_COLUMN, IntegerType(), True), StructField("rows", LongType(), False)]
)


def rows_per_date(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Rows per date key in the partitioned table at ``path`` (pruned to ``keys`` when given)."""
    if existing_schema(spark, path) is None:
        return spark.createDataFrame([], ROWS_PER_DATE_SCHEMA)
    df = spark.read.parquet(path)
    if keys is not None:
        df = df.where(F.col(PARTITION_COLUMN).isin(keys))
    return df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def write_date_partitions(fact: DataFrame, path: str) -> set[int]:
    """Swap the fact's date partitions into ``path`` and return the dates written.

    The dates are observed while the write runs (at most one per day of the data,
    collected as one small set), so the fact is computed once.
    """
    obs = Observation(f"dates-{uuid.uuid4().hex[:8]}")
    observed = fact.observe(obs, F.collect_set(PARTITION_COLUMN).alias("dates"))
    replace_partitions(observed, path, PARTITION_COLUMN)
    try:
        return {int(d) for d in obs.get["dates"]}
    except Exception:
        # Spark removed the observed branch (an empty input); count the dates directly.
        return {int(r[0]) for r in fact.select(PARTITION_COLUMN).distinct().collect()}


def returns_fact_partitioned_write(fact: DataFrame, path: str) -> DataFrame:
    """Write ``fact`` partitioned by date key, replacing only the dates it holds; rows per date written."""
    written = sorted(write_date_partitions(fact, path))
    return rows_per_date(fact.sparkSession, path, written)


def read_fact_dates(spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The fact rows of a date-partitioned table from ``first_day`` to ``last_day`` inclusive.

    The range is a filter on the partition column, so Spark lists and reads only
    the folders of those dates; columns come back in the fact's order.
    """
    lo, hi = (int(d.strftime("%Y%m%d")) for d in (first_day, last_day))
    df = spark.read.parquet(path).where(F.col(PARTITION_COLUMN).between(lo, hi))
    return df.select(*[c for c in FACT_COLUMNS if c in df.columns])


def reconcile_load(
    loaded: DataFrame, fresh: DataFrame, first_day: dt.date | None, last_day: dt.date | None
) -> DataFrame:
    """Per date key, the rows of a loaded fact table against a ``fresh`` fact of the same window.

    Rows are compared in all columns of the fact, null equal to null. ``missed_rows`` are
    those that the loaded table lacks, ``surplus_rows`` those that it holds too often.
    Other columns of the loaded table, such as an identity, are ignored.
    """
    net, keys = "DevolucionValorNetoTotal", window_date_keys(first_day, last_day)
    held = loaded.where(F.col(PARTITION_COLUMN).between(keys[0], keys[-1]) if keys else F.lit(False))
    held = held.select(*(F.col(f.name).cast(f.dataType) for f in fresh.schema.fields))
    both = held.withColumn("_fresh", F.lit(False)).union(fresh.withColumn("_fresh", F.lit(True)))

    def sides(name: str, value):
        return [value(~F.col("_fresh")).alias(f"loaded_{name}"), value(F.col("_fresh")).alias(f"fresh_{name}")]

    rows = both.groupBy(*fresh.columns).agg(
        *sides("rows", F.count_if), *sides("net_total", lambda side: F.sum(F.when(side, F.col(net))))
    )
    missed = F.col("fresh_rows") - F.col("loaded_rows")
    return rows.groupBy(PARTITION_COLUMN).agg(
        *(F.sum(c).alias(c) for c in ("loaded_rows", "fresh_rows")),
        *(
            F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,8)").alias(c)
            for c in ("loaded_net_total", "fresh_net_total")
        ),
        F.sum(F.greatest(missed, F.lit(0))).alias("missed_rows"),
        F.sum(F.greatest(-missed, F.lit(0))).alias("surplus_rows"),
    )


def returns_window_reload(fact: DataFrame, path: str, first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """Replace the target's rows for every date of the window with ``fact``; rows per window date after.

    The fresh rows are written aside, one folder per date. One step then puts a new version of the
    table in force: the dates outside the window as they were, and of the window the fresh dates
    alone. A run stopped before that step changes nothing, and a rerun reaches the same target.
    ``bodega.sinks.versions.read_current`` reads the table.
    """
    spark, keys = fact.sparkSession, window_date_keys(first_day, last_day)
    if not keys:
        return spark.createDataFrame([], ROWS_PER_DATE_SCHEMA)
    window = {f"{PARTITION_COLUMN}={key}" for key in keys}
    base, parts = versions.current_version(spark, path)
    held, run = versions.read_partitions(spark, path, parts), versions.new_run()
    fresh = check_target_columns(fact.where(F.col(PARTITION_COLUMN).between(keys[0], keys[-1])), held.schema if held is not None else None)
    overwrite_partitions(fresh, f"{path}/{run}", PARTITION_COLUMN)
    written = window.intersection(versions.folders_in(spark, f"{path}/{run}"))
    versions.publish(spark, path, base, {part: r for part, r in parts.items() if part not in window} | dict.fromkeys(written, run))
    loaded = versions.read_partitions(spark, path, dict.fromkeys(written, run))
    if loaded is None:
        return spark.createDataFrame([], ROWS_PER_DATE_SCHEMA)
    return loaded.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def load_each_choice(extract: DataFrame, dims: Dimensions, target: str) -> DataFrame:
    """Load the fact once with each choice for missing values, and report what the targets hold.

    Each choice has its own table below ``target``. One row per choice and column of the fact: the
    table's ``rows``, and how many of them are null in that column.
    """
    spark, reports = extract.sparkSession, []
    extract.write.parquet(f"{target}/extract")  # computed once for all choices
    extract = spark.read.parquet(f"{target}/extract")
    for choice in MISSING:
        returns_load(extract, dims, f"{target}/{choice}", missing=choice)
        table = spark.read.parquet(f"{target}/{choice}")
        counts = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls")) for c in FACT_COLUMNS]
        counted = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*counts).alias("columns"))
        reports.append(
            counted.select("rows", F.explode("columns").alias("c")).select(F.lit(choice).alias("missing"), "c.column_name", "rows", "c.nulls")
        )
    return reduce(DataFrame.union, reports)
