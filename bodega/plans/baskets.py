"""Products that are bought together, mined from the register's receipts."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_SHARE = Decimal("0.0001")
# Products of a receipt that one task pairs with the rest of it.
BLOCK = 200


def products_bought_together(sales: DataFrame, min_share: Decimal = MIN_SHARE) -> DataFrame:
    """Pairs of products on at least ``min_share`` of all receipts, with their lift.

    A receipt is a number with at least one product code; a product is on it or not. ``lift`` is how
    many times more often the two meet than they would by chance. ``product_a`` comes first by
    code points.

    A pair can't be more frequent than either product, so rare products go before any pair is
    formed; at most ``1 / min_share`` times the mean number of products on a receipt are left. The
    products of a long receipt are dealt into blocks, each paired with the whole in its own task.
    """
    baskets = sales.where("NUMERO IS NOT NULL AND COD_PRODUC <> ''").select("NUMERO", "COD_PRODUC").distinct()
    total = baskets.select("NUMERO").distinct().count()
    least = max(1, math.ceil(min_share * total))
    product = baskets.groupBy("COD_PRODUC").agg(F.count(F.lit(1)).alias("bought")).where(F.col("bought") >= least)
    kept = baskets.join(product, "COD_PRODUC").withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("NUMERO")))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    kept = kept.where("size > 1").withColumn("blocks", blocks)
    a = kept.select(
        "NUMERO",
        F.pmod(F.xxhash64("COD_PRODUC"), F.col("blocks")).cast("int").alias("block"),
        F.col("COD_PRODUC").alias("product_a"),
        F.col("bought").alias("bought_a"),
    )
    b = kept.select(
        "NUMERO",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("COD_PRODUC").alias("product_b"),
        F.col("bought").alias("bought_b"),
    )
    pairs = a.join(b, ["NUMERO", "block"]).where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("receipts"), F.first("bought_a").alias("bought_a"), F.first("bought_b").alias("bought_b")
    )
    lift = F.col("receipts").cast("double") * total / (F.col("bought_a").cast("double") * F.col("bought_b"))
    return counted.where(F.col("receipts") >= least).select("product_a", "product_b", "receipts", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH basket AS (SELECT DISTINCT NUMERO, COD_PRODUC FROM venta01 WHERE NUMERO IS NOT NULL AND COD_PRODUC <> ''),
     total AS (SELECT count(DISTINCT NUMERO) AS n FROM basket),
     product AS (SELECT COD_PRODUC, count(*) AS n FROM basket GROUP BY COD_PRODUC),
     pair AS (
       SELECT a.COD_PRODUC AS product_a, b.COD_PRODUC AS product_b, count(*) AS receipts
       FROM basket a JOIN basket b ON a.NUMERO = b.NUMERO AND a.COD_PRODUC < b.COD_PRODUC GROUP BY ALL
     )
SELECT product_a, product_b, receipts, receipts::DOUBLE * total.n / (a.n::DOUBLE * b.n) AS lift
FROM pair JOIN product a ON a.COD_PRODUC = product_a JOIN product b ON b.COD_PRODUC = product_b, total
WHERE receipts >= 0.0001 * total.n
"""
