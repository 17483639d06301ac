"""Register sales reports: best sellers, mean sale value, price against quantity, and
daily, per-product and per-receipt totals.

Sales lines pair with product master records on the exact product code; a code
listed twice in the master pairs each sales line twice, and repeated sales
records count each time. The product master is small and fixed in size, so Spark
broadcasts it by its measured size; sales are never shuffled for the pairing. The
hot product code (on a tenth of all lines) is combined inside each task by the
partial aggregate before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.functions.dates import year_month
from bodega.functions.text import product_label
from bodega.operators.aggregates import group_mean, group_sum, mean_as_double, sum_or_zero
from bodega.operators.filters import filter_not_free
from bodega.operators.joins import enrich
from bodega.operators.ordering import top_k, top_k_per_group

REPORT_K = 5


def sales_with_products(
    sales: DataFrame, products: DataFrame, how: str = "left", matched_flag: str | None = None
) -> DataFrame:
    """Each sales line with the description, free flag and price of every matching product record.

    With ``matched_flag`` a boolean column of that name tells whether the line found
    a product record (a left pairing keeps unmatched lines with null product columns).
    """
    p = products.select(F.col("COD_PRODUC").alias("_p_cod"), "DESCRIPCIO", "ESGRATUITO", "VENTA1")
    paired = enrich(sales, p, "COD_PRODUC", p["_p_cod"], how=how, null_safe=True)
    if matched_flag:
        paired = paired.withColumn(matched_flag, F.col("_p_cod").isNotNull())
    return paired.drop("_p_cod")


def _ranking(measure: str):
    return [F.desc_nulls_last(measure), F.asc("COD_PRODUC"), F.asc("DESCRIPCIO")]


def top_products_by_quantity(sales: DataFrame, products: DataFrame, k: int = REPORT_K) -> DataFrame:
    """The ``k`` non-free products with the most units sold, labelled ``code - description``."""
    paired = filter_not_free(sales_with_products(sales, products))
    totals = group_sum(paired, ["COD_PRODUC", "DESCRIPCIO"], "CANTIDAD")
    ranked = top_k(totals, _ranking("CANTIDAD"), k)
    return ranked.select(
        "position", "COD_PRODUC", "DESCRIPCIO", "CANTIDAD", product_label("COD_PRODUC", "DESCRIPCIO").alias("label")
    )


def top_products_by_average_sale(sales: DataFrame, products: DataFrame, k: int = REPORT_K) -> DataFrame:
    """The ``k`` non-free products with the highest mean line value (a null mean ranks last)."""
    paired = filter_not_free(sales_with_products(sales, products))
    means = group_mean(paired, ["COD_PRODUC", "DESCRIPCIO"], "VALORBASE")
    return top_k(means, _ranking("VALORBASE"), k).select("position", "COD_PRODUC", "DESCRIPCIO", "VALORBASE")


def price_vs_quantity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One point per sales line and matching product record: the product's price and the line's quantity."""
    return sales_with_products(sales, products, how="inner").select("COD_PRODUC", "VENTA1", "CANTIDAD")


def price_quantity_fit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Least-squares line of quantity against price over the price-and-quantity points.

    Uses Spark's regression aggregates, which merge partial moments across tasks;
    slope, intercept and r2 are null when fewer than two distinct prices occur.
    """
    pts = price_vs_quantity(sales, products).select(
        F.col("VENTA1").cast("double").alias("x"), F.col("CANTIDAD").cast("double").alias("y")
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
    )


def price_quantity_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product record (code and price), free products included."""
    paired = sales_with_products(sales, products, how="inner")
    return paired.groupBy("COD_PRODUC", "VENTA1").agg(
        F.count(F.lit(1)).alias("lines"), sum_or_zero("CANTIDAD").alias("quantity")
    )


def free_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units and value handed out free of charge, per product code."""
    paired = sales_with_products(sales, products, how="inner").where(F.col("ESGRATUITO") == F.lit(True))
    return paired.groupBy("COD_PRODUC").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("CANTIDAD").alias("quantity"),
        sum_or_zero("VALORBASE").alias("value"),
    )


def top_products_by_quantity_per_month(sales: DataFrame, products: DataFrame, k: int = REPORT_K) -> DataFrame:
    """For each calendar month, the ``k`` non-free products with the most units sold."""
    paired = filter_not_free(sales_with_products(sales, products)).where(F.col("FECHA").isNotNull())
    y, m = year_month("FECHA")
    totals = (
        paired.where(F.col("DESCRIPCIO").isNotNull())
        .groupBy(y, m, "COD_PRODUC", "DESCRIPCIO")
        .agg(sum_or_zero("CANTIDAD").alias("CANTIDAD"))
    )
    ranked = top_k_per_group(totals, ["year", "month"], _ranking("CANTIDAD"), k)
    return ranked.select("year", "month", "position", "COD_PRODUC", "DESCRIPCIO", "CANTIDAD")


def sales_by_day(sales: DataFrame) -> DataFrame:
    """Lines, distinct receipts, units and value per sale date (a null date is one group)."""
    return sales.groupBy("FECHA").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("NUMERO").alias("receipts"),
        sum_or_zero("CANTIDAD").alias("quantity"),
        sum_or_zero("VALORBASE").alias("value"),
    )


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Lines, distinct receipts, units and value per calendar month of the sale date."""
    return (
        sales.where(F.col("FECHA").isNotNull())
        .groupBy(*year_month("FECHA"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("NUMERO").alias("receipts"),
            sum_or_zero("CANTIDAD").alias("quantity"),
            sum_or_zero("VALORBASE").alias("value"),
        )
    )


def sales_by_weekday(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Lines, receipts and value per day of the week, from the calendar row of each sale date.

    Sales join the calendar on the ``yyyyMMdd`` key of their date; sales without a
    date or without a calendar row are left out. The calendar has one row per day,
    so Spark broadcasts it by its measured size.
    """
    from bodega.functions.dates import date_key

    keyed = sales.where(F.col("FECHA").isNotNull()).withColumn("_key", date_key("FECHA").cast("bigint"))
    d = dates.select("FechaClave", "DiaSemana", "NombreDia")
    joined = keyed.join(d, keyed["_key"] == d["FechaClave"], "inner")
    return joined.groupBy("DiaSemana", "NombreDia").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("NUMERO").alias("receipts"),
        sum_or_zero("VALORBASE").alias("value"),
    )


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Lines, units, value and mean line value per product code as stored."""
    return sales.groupBy("COD_PRODUC").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("CANTIDAD").alias("quantity"),
        sum_or_zero("VALORBASE").alias("value"),
        mean_as_double("VALORBASE").alias("mean_value"),
    )


def sales_by_receipt(sales: DataFrame) -> DataFrame:
    """Basket totals per receipt number: lines, units, value and first and last sale date."""
    return sales.groupBy("NUMERO").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_or_zero("CANTIDAD").alias("quantity"),
        sum_or_zero("VALORBASE").alias("value"),
        F.min("FECHA").alias("first_date"),
        F.max("FECHA").alias("last_date"),
    )


def receipt_size_distribution(sales: DataFrame) -> DataFrame:
    """How many receipts have each number of lines."""
    per_receipt = sales.groupBy("NUMERO").agg(F.count(F.lit(1)).alias("lines_per_receipt"))
    return per_receipt.groupBy("lines_per_receipt").agg(F.count(F.lit(1)).alias("receipts"))


def sales_moving_average_7d(sales: DataFrame) -> DataFrame:
    """Daily sales value and its trailing seven-day average, days without sales counting as 0.

    Each day's total is sent to itself and to the six following days and summed per
    target day, in one pass: the copy sent to the day itself carries the day's own
    value and marks the day as one with sales. No ordered window over the whole
    history and no self-join are needed.
    """
    daily = (
        sales.where(F.col("FECHA").isNotNull())
        .groupBy("FECHA")
        .agg(sum_or_zero("VALORBASE").alias("_v"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"), "FECHA", "_v"
    ).select(F.date_add("FECHA", F.col("_k")).alias("_target"), "_k", "_v")
    per_day = spread.groupBy("_target").agg(
        F.sum("_v").alias("_s7"),
        F.max(F.when(F.col("_k") == 0, F.col("_v"))).alias("value"),
        F.max(F.col("_k") == 0).alias("_has_sales"),
    )
    return per_day.where(F.col("_has_sales")).select(
        F.col("_target").alias("FECHA"), "value", (F.col("_s7").cast("double") / F.lit(7.0)).alias("avg_7d")
    )


def product_rank_by_month(sales: DataFrame) -> DataFrame:
    """Units sold per month and product code, with the code's dense rank within the month."""
    from pyspark.sql import Window

    y, m = year_month("FECHA")
    monthly = (
        sales.where(F.col("FECHA").isNotNull())
        .groupBy(y, m, "COD_PRODUC")
        .agg(sum_or_zero("CANTIDAD").alias("quantity"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("quantity"))
    return monthly.withColumn("rank", F.dense_rank().over(w).cast("int"))


def duplicate_sales_records(sales: DataFrame) -> DataFrame:
    """Sales records held more than once (all six columns equal, nulls equal), with their copy count."""
    keys = ["NUMERO", "FECHA", "COD_PRODUC", "CANTIDAD", "VALORBASE", "_NullFlags"]
    return (
        sales.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("NUMERO", "FECHA", "COD_PRODUC", "CANTIDAD", "VALORBASE", "copies")
    )


def sales_without_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows, units and value per product code that the product master lacks."""
    codes = products.select(F.col("COD_PRODUC").alias("_p_cod"))
    missing = sales.join(codes, sales["COD_PRODUC"] == codes["_p_cod"], "left_anti")
    return missing.groupBy("COD_PRODUC").agg(
        F.count(F.lit(1)).alias("rows"),
        sum_or_zero("CANTIDAD").alias("quantity"),
        sum_or_zero("VALORBASE").alias("value"),
    )


def product_catalog_conflicts(products: DataFrame) -> DataFrame:
    """Product codes listed more than once in the master, with their description and price spread."""
    return (
        products.groupBy("COD_PRODUC")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("DESCRIPCIO").alias("descriptions"),
            F.min("VENTA1").alias("min_price"),
            F.max("VENTA1").alias("max_price"),
        )
        .where(F.col("records") >= 2)
    )


# DuckDB statements over the raw tables that state what each report returns.
PAIRED_NOT_FREE_SQL = """
SELECT v.*, p.DESCRIPCIO, p.ESGRATUITO, p.VENTA1
FROM venta01 v JOIN producto p ON v.COD_PRODUC = p.COD_PRODUC
WHERE p.ESGRATUITO = false
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
WITH g AS (
  SELECT COD_PRODUC, DESCRIPCIO, CAST(coalesce(sum(CANTIDAD), 0) AS DECIMAL(28,4)) AS CANTIDAD
  FROM ({PAIRED_NOT_FREE_SQL}) s WHERE DESCRIPCIO IS NOT NULL
  GROUP BY COD_PRODUC, DESCRIPCIO
), t AS (
  SELECT * FROM g ORDER BY CANTIDAD DESC NULLS LAST, COD_PRODUC, DESCRIPCIO LIMIT 5
)
SELECT CAST(row_number() OVER (ORDER BY CANTIDAD DESC NULLS LAST, COD_PRODUC, DESCRIPCIO) - 1 AS INTEGER) AS position,
       COD_PRODUC, DESCRIPCIO, CANTIDAD, COD_PRODUC || ' - ' || DESCRIPCIO AS label
FROM t
"""

TOP_PRODUCTS_BY_AVERAGE_SALE_SQL = f"""
WITH g AS (
  SELECT COD_PRODUC, DESCRIPCIO, CAST(sum(VALORBASE) AS DOUBLE) / nullif(count(VALORBASE), 0) AS VALORBASE
  FROM ({PAIRED_NOT_FREE_SQL}) s WHERE DESCRIPCIO IS NOT NULL
  GROUP BY COD_PRODUC, DESCRIPCIO
), t AS (
  SELECT * FROM g ORDER BY VALORBASE DESC NULLS LAST, COD_PRODUC, DESCRIPCIO LIMIT 5
)
SELECT CAST(row_number() OVER (ORDER BY VALORBASE DESC NULLS LAST, COD_PRODUC, DESCRIPCIO) - 1 AS INTEGER) AS position,
       COD_PRODUC, DESCRIPCIO, VALORBASE
FROM t
"""

PRICE_VS_QUANTITY_SQL = """
SELECT v.COD_PRODUC, p.VENTA1, v.CANTIDAD
FROM venta01 v JOIN producto p ON v.COD_PRODUC = p.COD_PRODUC
"""

PRICE_QUANTITY_FIT_SQL = f"""
SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_r2(y, x) END AS r2
FROM (SELECT CAST(VENTA1 AS DOUBLE) AS x, CAST(CANTIDAD AS DOUBLE) AS y FROM ({PRICE_VS_QUANTITY_SQL}) s
      WHERE VENTA1 IS NOT NULL AND CANTIDAD IS NOT NULL) pts
"""

PRICE_QUANTITY_BY_PRODUCT_SQL = f"""
SELECT COD_PRODUC, VENTA1, count(*) AS lines, CAST(coalesce(sum(CANTIDAD), 0) AS DECIMAL(28,4)) AS quantity
FROM ({PRICE_VS_QUANTITY_SQL}) s GROUP BY COD_PRODUC, VENTA1
"""

FREE_PRODUCT_SALES_SQL = """
SELECT v.COD_PRODUC, count(*) AS lines,
       CAST(coalesce(sum(v.CANTIDAD), 0) AS DECIMAL(28,4)) AS quantity,
       CAST(coalesce(sum(v.VALORBASE), 0) AS DECIMAL(28,4)) AS value
FROM venta01 v JOIN producto p ON v.COD_PRODUC = p.COD_PRODUC
WHERE p.ESGRATUITO = true
GROUP BY v.COD_PRODUC
"""

TOP_PRODUCTS_BY_QUANTITY_PER_MONTH_SQL = f"""
WITH g AS (
  SELECT CAST(year(FECHA) AS INTEGER) AS year, CAST(month(FECHA) AS INTEGER) AS month, COD_PRODUC, DESCRIPCIO,
         CAST(coalesce(sum(CANTIDAD), 0) AS DECIMAL(28,4)) AS CANTIDAD
  FROM ({PAIRED_NOT_FREE_SQL}) s WHERE DESCRIPCIO IS NOT NULL AND FECHA IS NOT NULL
  GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY CANTIDAD DESC, COD_PRODUC, DESCRIPCIO) AS rn FROM g
)
SELECT year, month, CAST(rn - 1 AS INTEGER) AS position, COD_PRODUC, DESCRIPCIO, CANTIDAD FROM r WHERE rn <= 5
"""

SALES_BY_DAY_SQL = """
SELECT FECHA, count(*) AS lines, count(DISTINCT NUMERO) AS receipts,
       CAST(coalesce(sum(CANTIDAD), 0) AS DECIMAL(28,4)) AS quantity,
       CAST(coalesce(sum(VALORBASE), 0) AS DECIMAL(28,4)) AS value
FROM venta01 GROUP BY FECHA
"""

SALES_BY_PRODUCT_SQL = """
SELECT COD_PRODUC, count(*) AS lines,
       CAST(coalesce(sum(CANTIDAD), 0) AS DECIMAL(28,4)) AS quantity,
       CAST(coalesce(sum(VALORBASE), 0) AS DECIMAL(28,4)) AS value,
       CAST(sum(VALORBASE) AS DOUBLE) / nullif(count(VALORBASE), 0) AS mean_value
FROM venta01 GROUP BY COD_PRODUC
"""

SALES_BY_RECEIPT_SQL = """
SELECT NUMERO, count(*) AS lines,
       CAST(coalesce(sum(CANTIDAD), 0) AS DECIMAL(28,4)) AS quantity,
       CAST(coalesce(sum(VALORBASE), 0) AS DECIMAL(28,4)) AS value,
       min(FECHA) AS first_date, max(FECHA) AS last_date
FROM venta01 GROUP BY NUMERO
"""

RECEIPT_SIZE_DISTRIBUTION_SQL = """
SELECT lines_per_receipt, count(*) AS receipts
FROM (SELECT NUMERO, count(*) AS lines_per_receipt FROM venta01 GROUP BY NUMERO) r
GROUP BY lines_per_receipt
"""

SALES_MOVING_AVERAGE_7D_SQL = """
WITH d AS (
  SELECT FECHA, CAST(coalesce(sum(VALORBASE), 0) AS DECIMAL(28,4)) AS value
  FROM venta01 WHERE FECHA IS NOT NULL GROUP BY FECHA
)
SELECT FECHA, value,
       CAST(sum(value) OVER (ORDER BY FECHA RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DOUBLE) / 7.0 AS avg_7d
FROM d
"""

PRODUCT_RANK_BY_MONTH_SQL = """
WITH m AS (
  SELECT CAST(year(FECHA) AS INTEGER) AS year, CAST(month(FECHA) AS INTEGER) AS month, COD_PRODUC,
         CAST(coalesce(sum(CANTIDAD), 0) AS DECIMAL(28,4)) AS quantity
  FROM venta01 WHERE FECHA IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY quantity DESC) AS INTEGER) AS rank FROM m
"""

DUPLICATE_SALES_RECORDS_SQL = """
SELECT NUMERO, FECHA, COD_PRODUC, CANTIDAD, VALORBASE, count(*) AS copies
FROM venta01 GROUP BY NUMERO, FECHA, COD_PRODUC, CANTIDAD, VALORBASE, _NullFlags HAVING count(*) >= 2
"""

SALES_WITHOUT_PRODUCT_SQL = """
SELECT COD_PRODUC, count(*) AS rows,
       CAST(coalesce(sum(CANTIDAD), 0) AS DECIMAL(28,4)) AS quantity,
       CAST(coalesce(sum(VALORBASE), 0) AS DECIMAL(28,4)) AS value
FROM venta01 v WHERE NOT EXISTS (SELECT 1 FROM producto p WHERE p.COD_PRODUC = v.COD_PRODUC)
GROUP BY COD_PRODUC
"""

PRODUCT_CATALOG_CONFLICTS_SQL = """
SELECT COD_PRODUC, count(*) AS records, count(DISTINCT DESCRIPCIO) AS descriptions,
       min(VENTA1) AS min_price, max(VENTA1) AS max_price
FROM producto GROUP BY COD_PRODUC HAVING count(*) >= 2
"""

SALES_BY_MONTH_SQL = """
SELECT CAST(year(FECHA) AS INTEGER) AS year, CAST(month(FECHA) AS INTEGER) AS month, count(*) AS lines,
       count(DISTINCT NUMERO) AS receipts,
       CAST(coalesce(sum(CANTIDAD), 0) AS DECIMAL(28,4)) AS quantity,
       CAST(coalesce(sum(VALORBASE), 0) AS DECIMAL(28,4)) AS value
FROM venta01 WHERE FECHA IS NOT NULL GROUP BY 1, 2
"""

SALES_BY_WEEKDAY_SQL = """
SELECT d.DiaSemana, d.NombreDia, count(*) AS lines, count(DISTINCT v.NUMERO) AS receipts,
       CAST(coalesce(sum(v.VALORBASE), 0) AS DECIMAL(28,4)) AS value
FROM venta01 v JOIN dim_fecha d
  ON CAST(year(v.FECHA) * 10000 + month(v.FECHA) * 100 + day(v.FECHA) AS BIGINT) = d.FechaClave
WHERE v.FECHA IS NOT NULL
GROUP BY 1, 2
"""
