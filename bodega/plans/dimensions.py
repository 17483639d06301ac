"""Add to the warehouse dimensions the members that the operational tables have and they lack."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodega.functions.text import normalize_identifier
from bodega.sinks.versions import current_version, new_run, publish


@dataclass(frozen=True)
class Dimension:
    """Columns of a dimension, and where its business keys come from."""

    surrogate: str
    business: str
    source: str
    key: Column | str


def dimensions() -> dict[str, Dimension]:
    """The refreshed dimensions; keys are formed as the returns fact looks them up."""
    return {
        "dim_cliente": Dimension("ClienteClave", "ClienteClaveAlterna", "cuenta", normalize_identifier("NumeroIdentificacion")),
        "dim_empleado": Dimension("EmpleadoClave", "EmpleadoClaveAlterna", "contacto", "NumeroIdentificacion"),
        "dim_producto": Dimension("ProductoClave", "ProductoClaveAlterna", "producto", "COD_PRODUC"),
    }


def missing_keys(source: DataFrame, key: Column | str, members: DataFrame, business: str) -> DataFrame:
    """``business_key``: each key of ``source`` that no member has, once; null and empty keys are none."""
    keys = source.select((F.col(key) if isinstance(key, str) else key).alias("business_key")).where("business_key <> ''").distinct()
    return keys.join(members.select(F.col(business).alias("business_key")), "business_key", "left_anti")


def with_new_keys(keys: DataFrame, after: int, staging: str) -> DataFrame:
    """``keys`` with ``surrogate_key``, numbered from ``after`` + 1 on without gaps.

    The keys are written to ``staging`` first, each with the task that wrote it. A key's number is its
    place within its task after all earlier tasks' keys, so tasks number side by side, and
    a lost executor can't number a key twice.
    """
    keys.withColumn("task", F.spark_partition_id()).write.parquet(staging)
    staged = keys.sparkSession.read.parquet(staging)
    # One row for each task.
    before = F.sum("size").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = staged.groupBy("task").agg(F.count(F.lit(1)).alias("size")).select("task", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("task").orderBy("business_key"))
    return staged.join(tasks, "task").select("business_key", (F.lit(after) + F.col("before") + place).cast("bigint").alias("surrogate_key"))


def refresh_dimensions(spark: SparkSession, sources: dict[str, DataFrame], held: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the refreshed dimensions to ``target`` as one new version; one row per new member.

    ``sources`` are the operational tables and ``held`` the dimensions, by name. Once ``target`` has a
    version, its dimensions count instead of ``held``, so a second run adds nothing. Earlier members
    stay as they are. Nothing is in force until all three tables are written.
    """
    base, parts = current_version(spark, target)
    run, added = new_run(), []
    for name, d in dimensions().items():
        members = spark.read.parquet(f"{target}/{parts[name]}/{name}") if name in parts else held[name]
        last = members.agg(F.max(d.surrogate)).first()[0] or 0
        fresh = with_new_keys(missing_keys(sources[d.source], d.key, members, d.business), last, f"{target}/{run}/new_{name}")
        rows = fresh.select(F.col("surrogate_key").alias(d.surrogate), F.col("business_key").alias(d.business))
        members.unionByName(rows, allowMissingColumns=True).write.parquet(f"{target}/{run}/{name}")
        added.append(fresh.select(F.lit(name).alias("dimension"), "business_key", "surrogate_key"))
    publish(spark, target, base, {**parts, **dict.fromkeys(dimensions(), run)})
    return added[0].union(added[1]).union(added[2])


def read_dimension(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A dimension as the newest version at ``target`` holds it."""
    return spark.read.parquet(f"{target}/{current_version(spark, target)[1][name]}/{name}")
