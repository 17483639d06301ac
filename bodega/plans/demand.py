"""What products usually sell: unusual days, a forecast for purchasing, and classes by value.

Sales are added up by product and day (or year) first, so what is held of one product is at
most a number for each day of the calendar, however many records it has.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FORECAST_DAYS = 28
# Earlier periods of 28 days that a forecast learns from: two years.
FORECAST_PERIODS = 26


def _median(values: str, scale: int) -> Column:
    """Exact median of an array of decimals, the mean of the middle two if their number is even."""
    middle = " + ".join(f"element_at({values}, CAST((size({values}) + {i}) div 2 AS INT))" for i in (1, 2))
    return F.expr(f"CAST(({middle}) * 0.5 AS DECIMAL(30,{scale}))")


def sales_outlier_days(sales: DataFrame, limit: Decimal | int = 5) -> DataFrame:
    """Days on which a product sold far more or less than usual, from its first to its last sale.

    Usual is the median of its daily units, days without a sale included. A day is unusual if it lies
    more than ``limit`` times the median deviation from it. Products that sell the same on
    more than half of their days have no deviation and give no rows. Records without a date or code
    are left out, null quantities count as 0.
    """
    daily = (
        sales.where("FECHA IS NOT NULL AND COD_PRODUC <> ''")
        .groupBy("COD_PRODUC", F.col("FECHA").alias("day"))
        .agg(F.coalesce(F.sum("CANTIDAD"), F.lit(0)).cast("decimal(28,4)").alias("units"))
    )
    product = daily.groupBy("COD_PRODUC").agg(
        F.collect_list(F.struct("day", "units")).alias("sold"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    zero = "CAST(0 AS DECIMAL(28,4))"
    product = product.withColumn(
        "every", F.expr(f"sort_array(concat(sold.units, array_repeat({zero}, datediff(last, first) + 1 - size(sold))))")
    )
    # Exploding an array of one value has it computed once; the functions over arrays below would
    # otherwise take the median anew for each of their elements.
    product = product.select("*", F.explode(F.array(_median("every", 6))).alias("median_units"))
    product = product.withColumn("apart", F.expr("sort_array(transform(every, x -> CAST(abs(x - median_units) AS DECIMAL(30,6))))"))
    product = product.select("*", F.explode(F.array(_median("apart", 6))).alias("deviation"))
    most = F.lit(Decimal(limit)) * F.col("deviation")
    product = product.where("deviation > 0").withColumn("most", most)
    silent = f"transform(array_except(sequence(first, last), sold.day), d -> struct(d AS day, {zero} AS units))"
    unusual = F.expr(
        "concat(filter(sold, s -> abs(s.units - median_units) > most), "
        f"CASE WHEN abs(median_units) > most THEN {silent} ELSE filter(sold, s -> false) END)"
    )
    return product.select("COD_PRODUC", F.explode(unusual).alias("s"), "median_units", "deviation").select(
        F.col("COD_PRODUC").alias("product_code"), "s.day", "s.units", "median_units", "deviation"
    )


SALES_OUTLIER_DAYS_SQL = """
WITH daily AS (
  SELECT COD_PRODUC, FECHA, coalesce(sum(CANTIDAD), 0)::DECIMAL(28,4) AS units FROM venta01
  WHERE FECHA IS NOT NULL AND COD_PRODUC <> '' GROUP BY ALL
), calendar AS (
  SELECT COD_PRODUC, unnest(generate_series(min(FECHA), max(FECHA), INTERVAL 1 DAY))::DATE AS day FROM daily GROUP BY 1
), filled AS (
  SELECT c.COD_PRODUC, day, coalesce(units, 0)::DECIMAL(28,4) AS units
  FROM calendar c LEFT JOIN daily d ON c.COD_PRODUC = d.COD_PRODUC AND day = FECHA
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY COD_PRODUC ORDER BY units) AS place, count(*) OVER (PARTITION BY COD_PRODUC) AS n FROM filled
), middle AS (
  SELECT COD_PRODUC, (sum(units) * (3 - count(*)) * 0.5)::DECIMAL(30,6) AS median_units
  FROM placed WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1
), apart AS (
  SELECT COD_PRODUC, abs(units - median_units) AS apart, row_number() OVER (PARTITION BY COD_PRODUC ORDER BY abs(units - median_units)) AS place, n
  FROM placed JOIN middle USING (COD_PRODUC)
), spread AS (
  SELECT COD_PRODUC, (sum(apart) * (3 - count(*)) * 0.5)::DECIMAL(30,6) AS deviation
  FROM apart WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1
)
SELECT COD_PRODUC AS product_code, day, units, median_units, deviation
FROM filled JOIN middle USING (COD_PRODUC) JOIN spread USING (COD_PRODUC)
WHERE deviation > 0 AND abs(units - median_units) > 5 * deviation
"""


def product_demand_forecast(sales: DataFrame, from_date: dt.date | None = None) -> DataFrame:
    """Units of each product expected in the 28 days from ``from_date``, beside what was sold in them.

    The forecast is the median of the product's units over the 28-day periods before ``from_date``, up
    to two years back and no further than its first sale: half of the periods sold more, half less.
    Nothing recorded for ``from_date`` or later has a part in it. It is never negative. Unset,
    ``from_date`` is 27 days before the latest sale. Only products sold before it have a row.
    """
    sales = sales.where("FECHA IS NOT NULL AND COD_PRODUC <> ''")
    if from_date is None:
        latest = sales.agg(F.max("FECHA")).first()[0]
        from_date = latest and latest - dt.timedelta(days=FORECAST_DAYS - 1)
    # Period 0 is the forecast's; 1 is the one before it.
    period = F.ceil(F.date_diff(F.lit(from_date).cast("date"), "FECHA") / FORECAST_DAYS).cast("int")
    periods = sales.groupBy("COD_PRODUC", period.alias("period")).agg(F.coalesce(F.sum("CANTIDAD"), F.lit(0)).cast("decimal(28,4)").alias("units"))
    learnt = F.col("period").between(1, FORECAST_PERIODS)
    product = periods.groupBy("COD_PRODUC").agg(
        F.coalesce(F.sum(F.when(F.col("period") == 0, F.col("units"))), F.lit(0)).cast("decimal(28,4)").alias("units_sold"),
        F.max("period").alias("first"),
        F.collect_list(F.when(learnt, F.col("units"))).alias("sold"),
    )
    product = product.where("first > 0").withColumn(
        "every", F.expr(f"sort_array(concat(sold, array_repeat(CAST(0 AS DECIMAL(28,4)), least(first, {FORECAST_PERIODS}) - size(sold))))")
    )
    forecast = F.greatest(F.lit(0.0), _median("every", 6).cast("double"))
    return product.select(F.col("COD_PRODUC").alias("product_code"), "units_sold", forecast.alias("forecast"))


def product_abc_classes(sales: DataFrame, a_share: Decimal = Decimal("0.80"), b_share: Decimal = Decimal("0.95")) -> DataFrame:
    """Each year's products in classes A, B and C by their share of sales value.

    Products are ranked by value, equal ones by code. Those before which less than ``a_share`` of the
    year's value is ranked are A, then B up to ``b_share``, all others C. Products without a value
    above 0 are C and have no rank. A year's window holds one row per product.
    """
    value = F.coalesce(F.sum("VALORBASE"), F.lit(0)).cast("decimal(28,4)")
    yearly = sales.where("FECHA IS NOT NULL AND COD_PRODUC <> ''").groupBy(F.year("FECHA").alias("year"), "COD_PRODUC").agg(value.alias("value"))
    ranked = F.col("value") > 0
    order = Window.partitionBy("year", ranked).orderBy(F.desc("value"), "COD_PRODUC")
    total = F.sum("value").over(Window.partitionBy("year", ranked)).cast("decimal(30,4)")
    until = F.sum("value").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("decimal(30,4)")
    placed = yearly.withColumns({"total": total, "until": until, "place": F.row_number().over(order).cast("bigint")})
    before = F.col("until") - F.col("value")
    letter = (
        F.when(ranked & (before < F.col("total") * F.lit(a_share)), "A").when(ranked & (before < F.col("total") * F.lit(b_share)), "B").otherwise("C")
    )
    return placed.select(
        "year",
        F.col("COD_PRODUC").alias("product_code"),
        "value",
        F.when(ranked, F.col("place")).alias("rank"),
        F.when(ranked, F.col("until").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        letter.alias("class"),
    )


PRODUCT_ABC_CLASSES_SQL = """
WITH yearly AS (
  SELECT year(FECHA)::INTEGER AS year, COD_PRODUC, coalesce(sum(VALORBASE), 0)::DECIMAL(28,4) AS value FROM venta01
  WHERE FECHA IS NOT NULL AND COD_PRODUC <> '' GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER w AS rank, sum(value) OVER w AS until, sum(value) OVER (PARTITION BY year) AS total
  FROM yearly WHERE value > 0 WINDOW w AS (PARTITION BY year ORDER BY value DESC, COD_PRODUC ROWS UNBOUNDED PRECEDING)
)
SELECT year, COD_PRODUC AS product_code, value, rank, until::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN until - value < 0.80 * total THEN 'A' WHEN until - value < 0.95 * total THEN 'B' ELSE 'C' END AS class
FROM placed
UNION ALL SELECT year, COD_PRODUC, value, NULL, NULL, 'C' FROM yearly WHERE value <= 0
"""
