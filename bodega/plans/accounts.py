"""Customer accounts that were probably entered twice, by their identification numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bodega.functions.text import normalize_identifier
from bodega.operators.components import components


def typing_links(ids: DataFrame) -> DataFrame:
    """Links ``u``, ``v`` that join the distinct, non-empty texts ``id`` one typing error apart.

    No two texts are compared. Texts that differ in one character are equal without it, at the
    same place; swapped neighbours are equal once sorted; and a text with a character too many is
    another one without it. Texts that agree so are all one error apart, so each is linked to
    the smallest of them only, which joins the same groups.
    """
    places = ids.select("id", F.explode(F.sequence(F.lit(1), F.length("id"))).alias("place"))
    without = "concat(substring(id, 1, place - 1), substring(id, place + 1))"
    pair = "substring(id, place, 1), substring(id, place + 1, 1)"
    swapped = places.where("place < length(id)").selectExpr(
        "id", "-place AS place", f"concat(substring(id, 1, place - 1), least({pair}), greatest({pair}), substring(id, place + 2)) AS rest"
    )
    shorter = places.selectExpr("id", "place", f"{without} AS rest")
    alike = shorter.union(swapped).withColumn("v", F.min("id").over(Window.partitionBy("place", "rest"))).where("id != v")
    added = shorter.select("id", "rest").distinct().join(ids.select(F.col("id").alias("rest")), "rest")
    return alike.select(F.col("id").alias("u"), "v").union(added.select("id", "rest")).distinct()


def accounts_probably_same(accounts: DataFrame) -> DataFrame:
    """Every account with its group: accounts whose normalised numbers are equal or one typing error apart.

    An error is one character replaced, missing, added or swapped with its neighbour. Groups are
    joined by chains of links and named by their first account. Accounts without a number are
    in no group with others.
    """
    rows = accounts.select("CodCuenta", normalize_identifier("NumeroIdentificacion").alias("normalized_id"))
    numbers = rows.where("normalized_id <> ''").groupBy("normalized_id").agg(F.min("CodCuenta").alias("first"), F.count(F.lit(1)).alias("rows"))
    links = components(typing_links(numbers.select(F.col("normalized_id").alias("id"))))
    rooted = numbers.join(links.toDF("normalized_id", "root"), "normalized_id", "left").withColumn("root", F.coalesce("root", "normalized_id"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("group_account"), F.sum("rows").alias("accounts"))
    named = rooted.join(groups, "root").select("normalized_id", "group_account", "accounts")
    return rows.join(named, "normalized_id", "left").select(
        "CodCuenta",
        "normalized_id",
        F.coalesce("group_account", "CodCuenta").alias("group_account"),
        F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"),
    )
