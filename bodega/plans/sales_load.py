"""Load the register's sales into the warehouse, and set aside the records without keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.sinks.versions import current_version, new_run, publish

SALES = "fact_venta"
SET_ASIDE = "venta_apartada"


def sales_with_keys(sales: DataFrame, calendar: DataFrame, products: DataFrame) -> DataFrame:
    """One row per sales record with its date and product keys, and the ``problem`` if one is missing.

    Of several keys the smallest counts, so no sale is repeated. Codes match exactly.
    """
    days = calendar.groupBy(F.col("Fecha").alias("sale_date")).agg(F.min("FechaClave").cast("bigint").alias("date_key"))
    codes = products.groupBy(F.col("ProductoClaveAlterna").alias("product_code")).agg(F.min("ProductoClave").cast("bigint").alias("product_key"))
    rows = sales.select(
        F.col("NUMERO").alias("receipt"),
        F.col("FECHA").alias("sale_date"),
        F.col("COD_PRODUC").alias("product_code"),
        F.col("CANTIDAD").alias("quantity"),
        F.col("VALORBASE").alias("value"),
    )
    keyed = rows.join(days, "sale_date", "left").join(codes, "product_code", "left")
    problem = F.when(F.col("date_key").isNull(), "date").when(F.col("product_key").isNull(), "product")
    return keyed.select(*rows.columns, "date_key", "product_key", problem.alias("problem"))


def sales_fact_load(spark: SparkSession, sales: DataFrame, calendar: DataFrame, products: DataFrame, target: str) -> DataFrame:
    """Replace the sales fact and the records set aside at ``target`` in one step; the rows of both.

    Both tables are written in one pass to a folder of the run, then published together as the next
    version (see ``bodega.sinks.versions``), so a run that fails leaves the tables as they were.
    """
    base, parts = current_version(spark, target)
    run, keyed = new_run(), sales_with_keys(sales, calendar, products)
    table = F.when(F.col("problem").isNull(), SALES).otherwise(SET_ASIDE)
    keyed.withColumn("table", table).write.partitionBy("table").parquet(f"{target}/{run}/sales")
    publish(spark, target, base, {**parts, "sales": run})
    return _current(spark, target).drop("table")


def _current(spark: SparkSession, target: str) -> DataFrame:
    schema = """receipt string, sale_date date, product_code string, quantity decimal(18,4), value decimal(18,4),
        date_key bigint, product_key bigint, problem string, table string"""
    return spark.read.schema(schema).parquet(f"{target}/{current_version(spark, target)[1]['sales']}/sales")


def read_sales(spark: SparkSession, target: str, table: str = SALES) -> DataFrame:
    """The sales fact in force at ``target``, or with ``SET_ASIDE`` the records without keys."""
    return _current(spark, target).where(F.col("table") == table).drop("table")
