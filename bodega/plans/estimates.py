"""Sketch-based estimates: distinct customers and products, value quantiles and heavy hitters.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task builds a
  fixed-size sketch per group and only sketches are shuffled and merged, so the
  cost does not grow with the number of distinct values. With ``lg_config_k`` 14
  the relative standard error is about 0.8%; below a few hundred values the
  sketch keeps exact coupons and returns the exact count.
* Quantiles use Spark's mergeable Greenwald-Khanna summaries
  (``percentile_approx``) with a rank error of ``1 / accuracy`` of the group size.
* Heavy hitters are exact: the code domain is bounded by the catalogue, so the
  partial aggregate already shrinks each task's rows to one per code before the
  shuffle, and the one-percent threshold is a scalar subquery on the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.functions.dates import year_month

HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10000
HEAVY_HITTER_SHARE = 0.01


def distinct_estimate(col, lg_config_k: int = HLL_LG_CONFIG_K):
    """Estimated number of distinct non-null values of ``col`` in a group.

    The sketch library skips empty strings, so every value is fed with a one-character
    prefix: empty text then counts as a value of its own and distinct values stay
    distinct. Nulls stay null and are skipped.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), col), lg_config_k))


def approx_distinct_customers_by_month(headers: DataFrame) -> DataFrame:
    """Documents per month with the estimated number of distinct accounts (case-folded)."""
    return headers.groupBy(*year_month("FechaDocumento")).agg(
        F.count(F.lit(1)).alias("documents"),
        distinct_estimate(F.upper("CodCuenta")).alias("customers"),
    )


def approx_distinct_products_by_day(sales: DataFrame) -> DataFrame:
    """Sales lines per day with the estimated number of distinct product codes."""
    return (
        sales.where(F.col("FECHA").isNotNull())
        .groupBy("FECHA")
        .agg(F.count(F.lit(1)).alias("lines"), distinct_estimate(F.col("COD_PRODUC")).alias("products"))
    )


def approx_value_quantiles_by_month(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per month."""
    valued = sales.where(F.col("FECHA").isNotNull() & F.col("VALORBASE").isNotNull())
    q = F.percentile_approx("VALORBASE", [0.5, 0.9, 0.99], accuracy)
    g = valued.groupBy(*year_month("FECHA")).agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
    return g.select(
        "year",
        "month",
        "values",
        F.col("_q")[0].cast("decimal(18,4)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,4)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,4)").alias("p99"),
    )


def approx_top_products(sales: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Product codes on at least ``share`` of all sales rows, with their row counts."""
    threshold = sales.select((F.count(F.lit(1)) * F.lit(share)).alias("t")).scalar()
    counts = sales.groupBy("COD_PRODUC").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= threshold)


# DuckDB statement for the heavy hitters, which are counted exactly.
APPROX_TOP_PRODUCTS_SQL = """
SELECT COD_PRODUC, count(*) AS rows_estimate FROM venta01 GROUP BY COD_PRODUC
HAVING count(*) >= 0.01 * (SELECT count(*) FROM venta01)
"""
