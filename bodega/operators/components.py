"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.session import run_folder


def _nearest(links: DataFrame) -> DataFrame:
    """``(u, m)``: the smallest of each ``u`` and its neighbours ``v``."""
    return links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``u``, ``v``); the root is the smallest node.

    Alternates between linking the larger neighbours of each node to its smallest one and
    linking the smaller ones so, until every component is a star. Each round is written to
    the shared folder, which cuts lineage. Nodes without links don't appear.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    current, before, step = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")), None, 0
    while True:
        both = current.union(current.select("v", "u"))
        large = both.where("v > u").join(_nearest(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        nearest = _nearest(large)
        small = (
            large.join(nearest, "u")
            .where("v != m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(nearest.select("u", F.col("m").alias("v")))
            .where("u != v")
            .distinct()
        )
        small.write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
        now = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                current.select("v", "v").distinct()
            )
        before, step = now, step + 1
