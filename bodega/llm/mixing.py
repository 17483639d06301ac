"""Mix documents from several sources to target weights by systematic sampling.

Every source has a weight; its target is its share of all words by weight, but at
most ``max_repeats`` times the words it has, with the excess shared again among the
others by weight. A document of a source is expected ``target / words`` times in the
mix. Within a source the expected copies are prefix-summed in a fixed order, one
offset is added, and a document is emitted once per whole number that its interval
crosses: between ``floor`` and ``ceil`` of the expectation, never more than
``max_repeats`` whole copies.

The prefix sum is taken in two levels (positions inside small groups, then offsets of
the groups), so a source holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Offsets tried per source; the one whose mix comes nearest to the target is used.
OFFSETS = 32
# Parts that each size class of a source is dealt into before positions are numbered.
PARTS = 64


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from rows ``(source, source_size)``, one per source.

    ``weights`` go round the sources in code-point order, the null source last. With
    sources in order of ``cap / weight`` (cap = ``max_repeats * source_size``), a
    source is held at its cap exactly if the words left for it and all later ones
    would give it more; all others share what is left by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1)).withColumn(
        "cap", F.col("source_size") * float(max_repeats)
    )
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = F.greatest(left, F.lit(0.0)) / F.sum("weight").over(after)
    shared = weighed.withColumn("level", level).withColumn("held", F.col("cap") <= F.col("level") * F.col("weight"))
    # All sources that are not held share the level of the first of them.
    common = F.min(F.when(~F.col("held"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("held"), F.col("cap")).otherwise(F.least("cap", common * F.col("weight")))
    return shared.select("source", "source_size", "weight", target.alias("target"))


def mix_documents(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Whole copies of every document that the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns
    one row per document: ``doc_id, source, size, source_size, target, copies, taken``
    with ``taken = copies * size``, and the columns named in ``carried``, which also put
    documents of equal id and size in order. The same rows and seed give the same mix.

    A null or empty text has size 0 and takes 0 words; a null source is a source of its
    own. A source without words has target 0 and no copies. Repeated rows are documents
    of their own. An empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carried)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    # Documents of like size stand together, so that a step over one and not its
    # neighbour changes the words taken by little. Large ones come first.
    placed = sized.withColumn("size_class", -F.floor(F.log2(F.col("size") + 1.0) * 4)).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS))
    )
    group = ["source", "size_class", "part"]
    numbered = placed.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("doc_id", "size", *carried)))
    groups = (
        placed.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("members"))
        .withColumn("upto", F.sum("members").over(Window.partitionBy("source").orderBy("size_class", "part")))
        .select(*(F.col(c).alias(f"g_{c}") for c in group), (F.col("upto") - F.col("members")).alias("earlier"))
    )
    same_group = (
        F.col("source").eqNullSafe(F.col("g_source"))
        & (F.col("size_class") == F.col("g_size_class"))
        & (F.col("part") == F.col("g_part"))
    )
    rated = targets.select(
        F.col("source").alias("t_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )
    ranked = (
        numbered.join(groups, same_group)
        .join(rated, F.col("source").eqNullSafe(F.col("t_source")))
        .withColumn("rank", F.col("earlier") + F.col("place"))
    )

    def crossed(offset: Column) -> Column:
        upto, before = F.col("rate") * F.col("rank"), F.col("rate") * (F.col("rank") - 1)
        return (F.floor(upto + offset) - F.floor(before + offset)).cast("long")

    first = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20) / OFFSETS
    offsets = [first + i / OFFSETS for i in range(OFFSETS)]
    totals = ranked.groupBy("source").agg(
        F.first("target").alias("target"),
        F.first(first).alias("first"),
        *(F.sum(crossed(u) * F.col("size")).alias(f"w{i}") for i, u in enumerate(offsets)),
    )
    nearest = F.array_min(
        F.array(*(F.struct(F.abs(F.col(f"w{i}") - F.col("target")), F.col("first") + i / OFFSETS) for i in range(OFFSETS)))
    )
    chosen = totals.select(F.col("source").alias("o_source"), nearest["col2"].alias("offset"))
    return (
        ranked.join(chosen, F.col("source").eqNullSafe(F.col("o_source")))
        .withColumn("copies", crossed(F.col("offset")))
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *carried
        )
    )
