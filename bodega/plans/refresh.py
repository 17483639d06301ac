"""The reports menu as one job: compute the four reports and replace their tables.

The sales lines are paired with the product master once, projected to the columns
the product reports use, and written as a staging table in the run's shared
folder. The three product reports are then read from that table, so the register
files are scanned once however many reports use them, the lineage is cut (a lost
executor recomputes from the staging table, not from the sources), and nothing is
held in executor memory between reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bodega.functions.text import product_label
from bodega.operators.aggregates import group_mean, group_sum
from bodega.operators.filters import filter_not_free
from bodega.operators.ordering import top_k
from bodega.plans import calls as calls_plan
from bodega.plans import sales as sales_plan
from bodega.sinks.files import overwrite_table

REPORTS = ["top_products_by_quantity", "top_products_by_average_sale", "price_vs_quantity", "calls_by_year"]
RESULT_SCHEMA = StructType([StructField("report", StringType(), False), StructField("rows", LongType(), False)])


def product_reports(staged: DataFrame, k: int) -> dict[str, DataFrame]:
    """The three product reports from sales already paired with the product master."""
    ties = [F.asc("COD_PRODUC"), F.asc("DESCRIPCIO")]
    not_free = filter_not_free(staged)
    totals = group_sum(not_free, ["COD_PRODUC", "DESCRIPCIO"], "CANTIDAD")
    means = group_mean(not_free, ["COD_PRODUC", "DESCRIPCIO"], "VALORBASE")
    return {
        "top_products_by_quantity": top_k(totals, [F.desc_nulls_last("CANTIDAD"), *ties], k).select(
            "position", "COD_PRODUC", "DESCRIPCIO", "CANTIDAD", product_label("COD_PRODUC", "DESCRIPCIO").alias("label")
        ),
        "top_products_by_average_sale": top_k(means, [F.desc_nulls_last("VALORBASE"), *ties], k).select(
            "position", "COD_PRODUC", "DESCRIPCIO", "VALORBASE"
        ),
        "price_vs_quantity": staged.where(F.col("_matched")).select("COD_PRODUC", "VENTA1", "CANTIDAD"),
    }


def report_tables_refresh(
    sales: DataFrame,
    products: DataFrame,
    calls: DataFrame,
    dates: DataFrame,
    target_folder: str,
    staging: str,
    k: int = sales_plan.REPORT_K,
) -> DataFrame:
    """Replace each report's table under ``target_folder``; return the rows written per report.

    ``staging`` is a new folder in shared storage for the paired sales lines.
    """
    spark: SparkSession = sales.sparkSession
    paired = sales_plan.sales_with_products(sales, products, how="left", matched_flag="_matched").select(
        "COD_PRODUC", "CANTIDAD", "VALORBASE", "DESCRIPCIO", "ESGRATUITO", "VENTA1", "_matched"
    )
    overwrite_table(paired, staging)
    reports = product_reports(spark.read.parquet(staging), k)
    reports["calls_by_year"] = calls_plan.calls_by_year(calls, dates)
    counts = []
    for name in REPORTS:
        path = f"{target_folder.rstrip('/')}/{name}"
        overwrite_table(reports[name], path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, RESULT_SCHEMA)
