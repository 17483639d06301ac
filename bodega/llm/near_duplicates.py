"""Group near copies of documents with Order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it has come
before. A sketch takes the two shingles with the smallest hashes and keeps them in text
order, so it agrees for texts that are alike in wording and in order. Texts that agree in
a sketch meet in its bucket; the pairs that agree in enough sketches are verified: their
common shingles are aligned in order within a band, and ``similarity`` is the number
aligned over the number of shingles in either text.

Exact copies count as one text throughout. Within a bucket every text is first compared
with one leader, another in each bucket, which joins large groups at the cost of few
comparisons for each text; then all pairs of a bucket that are still in different groups
are compared, so that no link is lost. Texts that share a long passage but differ elsewhere,
or versions of one text a little too far apart, would make many such pairs in vain. Two
bounds keep pairs that can't reach ``similarity`` from being formed: the shingles of a text
that no other text has, and the parities of two texts, which differ in no more bits than
the texts do in shingles.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.llm.slices import over_slices
from bodega.llm.word_prints import byte_marks, mixed, words_of
from bodega.operators.components import components
from bodega.session import run_folder

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
# Sketches that a pair must agree in to be verified; similar texts agree in about ten.
AGREEING = 4
# Leaders of a bucket, round by round, before all pairs that are still apart are compared.
# Most texts of a large group find a link to some leader early, which ends their search.
LEADERS = (1, 4)
# Shingles of a batch that become rows together.
SHINGLES_AT_ONCE = 500_000
# Characters sketched at once; each takes about 50 bytes meanwhile.
SKETCHED_CHARS = 400_000
# Shingles (4 bytes each) looked up at once in those of one text.
COMPARED_BYTES = 2_000_000
# Numbers of 64 bits that hold the parities of a text. More bound longer texts closely.
PARITIES = 16
SKETCHED = "n bigint, sketches array<bigint>, shingles binary"
MARKS = byte_marks(set(range(256)) - {0x20, *range(0x09, 0x0E)})


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and fingerprint of every labelled shingle, in text order.

    A text of fewer than five words has one shingle of all its words; an empty one none.
    """
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(coded), np.uint8)
    start, _, words = words_of(data, MARKS)
    doc = np.searchsorted(np.cumsum([0, *(len(c) + 1 for c in coded)]), start, "right") - 1
    size = np.bincount(doc, minlength=len(texts))
    left = np.cumsum(size)[doc] - np.arange(len(doc))  # words from here to the end of the text
    prints = np.zeros(len(doc), np.uint64)
    for i in range(WORDS):
        here = np.flatnonzero(left > i)
        prints[here] = mixed(prints[here] + words[here + i] + np.uint64(i + 1))
    first = left == size[doc]
    kept = (left >= WORDS) | (first & (size[doc] < WORDS))
    doc, prints = doc[kept], prints[kept]
    # Label each shingle with the number of equal ones before it in the text.
    order = np.lexsort((prints, doc))
    new = np.ones(len(order), bool)
    new[1:] = (prints[order][1:] != prints[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    place = np.arange(len(order))
    label = np.empty(len(order), np.uint64)
    label[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return doc, np.where(label > 0, mixed(prints + label), prints)


def sketch(texts: list[str]) -> pd.DataFrame:
    """Order MinHash sketches and the labelled shingles (32 bits each) of every text."""
    doc, prints = shingles(texts)
    size = np.bincount(doc, minlength=len(texts))
    some = np.flatnonzero(size)
    out = np.zeros((len(texts), SKETCHES), np.int64)
    if len(some):
        begin, count = (np.cumsum(size) - size)[some], size[some]
        for i in range(SKETCHES):
            value = mixed(prints ^ np.uint64(0xA0761D6478BD642F * (i + 1) % (1 << 64)))
            low = np.repeat(np.minimum.reduceat(value, begin), count)
            at = np.flatnonzero(value == low)
            value[at] = np.iinfo(np.uint64).max
            second = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, begin), count))
            # One place per text, also should two hashes be equal.
            a = at[np.unique(doc[at], return_index=True)[1]]
            b = second[np.unique(doc[second], return_index=True)[1]]
            out[some, i] = mixed(mixed(prints[np.minimum(a, b)]) + prints[np.maximum(a, b)]).view(np.int64)
    parts = np.split((prints >> np.uint64(32)).astype(np.uint32), np.cumsum(size)[:-1])
    return pd.DataFrame({"n": size, "sketches": list(out), "shingles": [p.tobytes() for p in parts]})


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles of ``a`` and ``b`` aligned in order, over those in either; 0 if under ``least``.

    Two texts as similar as ``least`` can't be shifted by more than the shingles that they
    don't share, which gives the band.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b), 1):
        return 0.0
    band = int((len(a) + len(b)) * (1 - least) / (1 + least)) + 1
    _, at, to = np.intersect1d(a, b, return_indices=True)
    order = np.argsort(at)
    at, to = at[order], to[order]
    to = to[np.abs(at - to) <= band]
    common = len(to)
    if common and (np.diff(to) < 0).any():
        ends: list[int] = []  # smallest end of an increasing run, by its length
        for x in to.tolist():
            i = bisect_left(ends, x)
            ends[i : i + 1] = [x]
        common = len(ends)
    value = common / max(1, len(a) + len(b) - common)
    return value if value >= least else 0.0


def similarities(a: list[bytes], b: list[bytes], least: float) -> np.ndarray:
    """``aligned_similarity`` of many pairs; those that can't reach ``least`` aren't aligned.

    Runs of pairs with the same ``b`` (the join brings them together) look up the shingles
    of all their ``a`` in one table of ``b``, which can only count too many in common.
    """
    out, at = np.zeros(len(a)), 0
    while at < len(a):
        end, held = at + 1, len(a[at])
        while end < len(a) and held < COMPARED_BYTES and b[end] == b[at]:
            held += len(a[end])
            end += 1
        one = np.frombuffer(b[at], np.uint32)
        shift = max(6, 26 - len(one).bit_length()) if len(one) > 1000 else 16
        table = np.zeros(1 << (32 - shift), bool)
        table[one >> shift] = True
        sizes = np.array([len(x) // 4 for x in a[at:end]])
        hits = table[np.frombuffer(b"".join(a[at:end]), np.uint32) >> shift]
        common = np.minimum(np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64), len(one))
        for i in np.flatnonzero(common >= least * (sizes + len(one) - common)):
            out[at + i] = aligned_similarity(np.frombuffer(a[at + i], np.uint32), one, least)
        at = end
    return out


def parities(shingles: bytes) -> np.ndarray:
    """For each of ``64 * PARITIES`` bits, whether an odd number of the shingles fall on it.

    Shingles that two texts have in common cancel out, so their parities differ in at most
    as many bits as there are shingles that only one of them has.
    """
    bits = 64 * PARITIES
    odd = np.bincount(np.frombuffer(shingles, np.uint32) % np.uint32(bits), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _with_parities(texts: DataFrame) -> DataFrame:
    """``texts`` with their ``parities``."""

    def count(shingles: pd.Series) -> pd.Series:
        return pd.Series([parities(s) for s in shingles], dtype=object)

    return texts.withColumn("parities", F.pandas_udf(count, "array<bigint>")("shingles"))


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (``u``, ``v``) that are similar."""
    side = texts.select("id", "shingles")
    both = pairs.join(side.toDF("u", "a"), "u").join(side.toDF("v", "b"), "v")

    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(similarities(a.tolist(), b.tolist(), least), dtype=float)

    return both.where(F.pandas_udf(check, "double")("a", "b") >= least).select("u", "v")


def _agreeing() -> Column:
    """Bits of the sketches that both sides of a join agree in."""
    bits = (F.shiftleft((F.col(f"s{i}") == F.col(f"s{i}_v")).cast("int"), i) for i in range(SKETCHES))
    return reduce(Column.bitwiseOR, bits)


def _shared_shingles(texts: DataFrame) -> DataFrame:
    """``id``, ``size`` and ``shared``: shingles of a text, and those that some other text has too."""
    kind = texts.schema["id"].dataType.simpleString()

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["n"].cumsum() // SHINGLES_AT_ONCE):
                shingle = np.frombuffer(b"".join(part["shingles"]), np.int32)
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), part["n"]), "shingle": shingle})

    held = texts.select("id", "n", "shingles").mapInPandas(single, f"id {kind}, shingle int")
    once = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).where("n = 1")
    own = once.groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    sizes = texts.groupBy("id").agg(F.min("n").alias("size"), F.max("n").alias("most"), F.count(F.lit(1)).alias("rows"))
    # An id with several texts gets no bound.
    shared = F.when(F.col("rows") == 1, F.col("size") - F.coalesce("own", F.lit(0))).otherwise(F.col("most"))
    return sizes.join(own, "id", "left").select("id", "size", shared.alias("shared"))


def _open_buckets(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``buckets`` with the group (``root``) of every text, where texts of several groups meet."""
    placed = buckets.join(roots.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    apart = placed.groupBy("turn", "value").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 != r1")
    return placed.join(apart.select("turn", "value"), ["turn", "value"], "left_semi")


def _pairs_apart(open_: DataFrame, texts: DataFrame, leaders: int | None, least: float) -> DataFrame:
    """Pairs ``u``, ``v`` that share a bucket, agree in enough sketches and aren't linked yet.

    With ``leaders`` each text meets that many texts of its bucket, others for each number;
    without, all of them, each pair in the first bucket that it shares. Pairs that share too
    few shingles to be as similar as ``least`` are left out, if ``open_`` has the columns of
    ``_shared_shingles``, and those that differ in too many, if ``texts`` have ``parities``.
    """
    bucket = ["turn", "value"]
    # Plain columns that can't be null keep the join's condition small enough to be compiled.
    plain = [F.coalesce(F.col("sketches")[i], F.lit(0)).alias(f"s{i}") for i in range(SKETCHES)]
    if "parities" in texts.columns:
        plain += [F.coalesce(F.col("parities")[i], F.lit(0)).alias(f"p{i}") for i in range(PARITIES)]
        plain += [F.coalesce("n", F.lit(0)).alias("n")]
    placed = open_.join(texts.select("id", *plain), "id")
    facts = [c for c in placed.columns if c not in bucket]
    others = placed
    if leaders is not None:
        order = F.xxhash64("id", "turn", F.lit(leaders))
        leader = F.min(F.struct(order.alias("order"), *facts)).alias("leader")
        others = placed.groupBy(*bucket, F.pmod(order, F.lit(leaders)).alias("seat")).agg(leader).select(*bucket, "leader.*")
    others = others.select(*bucket, *(F.col(c).alias(f"{c}_v") for c in facts))
    wanted = F.col("root") != F.col("root_v")
    if leaders is None:
        wanted &= F.col("id") > F.col("id_v")
    if "shared" in facts:
        wanted &= F.least("shared", "shared_v") * (1 + least) >= (F.col("size") + F.col("size_v")) * least - 1e-6
    wanted &= F.bit_count(_agreeing()) >= AGREEING
    if leaders is None:
        wanted &= _agreeing().bitwiseAND(F.expr("shiftleft(1, turn) - 1")) == 0
    if "parities" in texts.columns:
        differing = reduce(Column.__add__, (F.bit_count(F.col(f"p{i}").bitwiseXOR(F.col(f"p{i}_v"))) for i in range(PARITIES)))
        wanted &= differing * (1 + least) <= (F.col("n") + F.col("n_v")) * (1 - least) + 1e-6
    pairs = placed.join(others, bucket).where(wanted).select(F.greatest("id", "id_v").alias("u"), F.least("id", "id_v").alias("v"))
    return pairs if leaders is None else pairs.distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents linked by exact equality or by at least ``similarity``, directly or through
    others, form a class, named by its smallest ``doc_id``. Texts without words (null,
    empty, white space) are in no class with others. Rows that repeat a ``doc_id`` are one
    document. A null ``doc_id`` has a null class. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")
    rows = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    copies = rows.select("doc_id", F.md5("text").alias("print"))
    first = copies.groupBy("print").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    (
        rows.select("doc_id", F.md5("text").alias("print"), over_slices(sketch, SKETCHED, F.col("text"), SKETCHED_CHARS).alias("s"))
        .select("doc_id", "print", "s.*")
        .write.parquet(f"{folder}/sketched")
    )
    same = copies.join(first.where("copies > 1"), "print").where("doc_id != id").select(F.col("doc_id").alias("u"), F.col("id").alias("v"), "print")
    same.write.parquet(f"{folder}/same")
    same = spark.read.parquet(f"{folder}/same")
    texts = spark.read.parquet(f"{folder}/sketched").withColumnRenamed("doc_id", "id")
    # One row stands for all copies of a text; other texts with the id of a copy stay.
    once = texts.join(same.select(F.col("u").alias("id"), "print"), ["id", "print"], "left_anti")
    buckets, same = once.select("id", F.posexplode("sketches").alias("turn", "value")), same.select("u", "v")
    shared = buckets.groupBy("turn", "value").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b")
    buckets.join(shared.select("turn", "value"), ["turn", "value"], "left_semi").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")
    texts.join(buckets.select("id").distinct(), "id", "left_semi").write.parquet(f"{folder}/candidates")
    texts = spark.read.parquet(f"{folder}/candidates")
    links = same.where(F.lit(False))
    open_ = buckets.withColumn("root", F.col("id"))
    for turn, leaders in enumerate([*LEADERS, None]):
        compared = texts if leaders else spark.read.parquet(f"{folder}/parities")
        _verified(_pairs_apart(open_, compared, leaders, similarity), texts, similarity).write.parquet(f"{folder}/links-{turn}")
        links = links.union(spark.read.parquet(f"{folder}/links-{turn}"))
        if turn == 0:
            # Most texts have found their group by now; only the others need the bound.
            left = _open_buckets(buckets, components(links)).select(*buckets.columns)
            left.write.parquet(f"{folder}/left")
            left = spark.read.parquet(f"{folder}/left")
            some = texts.join(left.select("id").distinct(), "id", "left_semi")
            # A text with too many shingles of its own is like no other.
            bounds = _shared_shingles(some).where(F.col("shared") >= F.col("size") * similarity - 1e-6)
            left.join(bounds, "id").write.parquet(f"{folder}/bounded")
            buckets = spark.read.parquet(f"{folder}/bounded")
            some = texts.join(buckets.select("id").distinct(), "id", "left_semi")
            _with_parities(some).drop("shingles").write.parquet(f"{folder}/parities")
        if leaders:
            open_ = _open_buckets(buckets, components(links))
    links = links.union(same)
    classes = components(links).toDF("doc_id", "class_id")
    return docs.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
