"""Remove long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes is assigned to one anchor inside it: the 40-byte string
with the smallest fingerprint, which depends on nothing but the content. Equal strings so
have equal anchors, and only the anchors, one for some 80 bytes, are compared across the
corpus. A stretch around an anchor that no other document has is left alone, and one that
is repeated as a whole is removed as a whole. What is left are stretches that differ around
a common anchor, mostly where copies begin, end or were edited. They meet by anchor in
shards, each of which gets a run-length index; the lengths it streams tell which strings
in them are repeated. Anchors with very many different stretches are compared as single
strings instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.run_length_index import RunLengthIndex
from bodega.llm.slices import over_slices
from bodega.llm.word_prints import mixed
from bodega.session import run_folder

LENGTH = 200
ANCHOR = 40
SHARD_BYTES = 2_000_000
# Different stretches around one anchor that fit a shard, at their greatest size.
SHARD_STRETCHES = SHARD_BYTES // (2 * LENGTH)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MARKS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


class Prints:
    """Fingerprints of any substrings of some bytes."""

    def __init__(self, data: np.ndarray):
        factors = np.full(len(data) + 1, _BASE, np.uint64)
        factors[0] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_MARKS[data] * np.multiply.accumulate(factors)[:-1], out=self.sums[1:])
        factors[1:] = _INVERSE
        self.back = np.multiply.accumulate(factors)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _anchors(texts: list[str]) -> pd.DataFrame:
    """Anchors of every text: fingerprint, that of the stretch, and its first and last string."""
    empty = np.zeros(0, np.int64)
    columns: dict[str, list] = {"anchor": [], "stretch": [], "first": [], "last": []}
    for text in texts:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        n, width = len(data) - LENGTH + 1, LENGTH - ANCHOR + 1
        if n < 1:
            for column in columns.values():
                column.append(empty)
            continue
        prints = Prints(data)
        place = np.arange(len(data) - ANCHOR + 1)
        short = prints(place, place + ANCHOR)
        # Smallest fingerprint in each window, the first of equals: minima from both sides of blocks.
        rows = -(-len(short) // width)
        block = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
        block[: len(short)] = short
        block = block.reshape(rows, width)
        from_left = np.minimum.accumulate(block, axis=1).ravel()
        from_right = np.minimum.accumulate(block[:, ::-1], axis=1)[:, ::-1].ravel()
        lowest = np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])
        # The next window has another anchor if its minimum is new or this one begins with it.
        moved = (lowest[1:] != lowest[:-1]) | (short[: n - 1] == lowest[:-1])
        first = np.concatenate(([0], np.flatnonzero(moved) + 1))
        last = np.append(first[1:] - 1, n - 1)
        columns["anchor"].append(lowest[first].view(np.int64))
        columns["stretch"].append(prints(first, last + LENGTH).view(np.int64))
        columns["first"].append(first)
        columns["last"].append(last)
    return pd.DataFrame(columns)


def repeated_strings(stretches: list[bytes]) -> list[np.ndarray]:
    """Starts of the ``LENGTH``-byte strings in each stretch that also start elsewhere in them."""
    text = np.frombuffer(b"\xff".join([*stretches, b""]), np.uint8)  # no UTF-8 text has this byte
    longest = RunLengthIndex(text).longest_repeats()
    begin = np.cumsum([0, *(len(s) + 1 for s in stretches)])
    return [
        np.flatnonzero(longest[b : b + len(s) - LENGTH + 1] >= LENGTH) for b, s in zip(begin, stretches, strict=False)
    ]


def _runs(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of consecutive numbers."""
    for part in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else ():
        yield int(part[0]), int(part[-1])


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index shards of sorted stretches; an anchor's stretches stay in one shard."""

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, first, starts in zip(rows["key"], rows["first"], repeated_strings(rows["bytes"].tolist()), strict=True):
            out += [(key, first + a, first + b) for a, b in _runs(starts)]
        return pd.DataFrame(out, columns=["key", "first", "last"])

    kept: list[pd.DataFrame] = []
    for batch in batches:
        kept.append(batch)
        if sum(part["bytes"].str.len().sum() for part in kept) > SHARD_BYTES:
            rows = pd.concat(kept, ignore_index=True)
            whole = rows["anchor"] != rows["anchor"].iat[-1]  # the last anchor may go on
            if whole.any():
                yield found(rows[whole])
            kept = [rows[~whole]]
    if kept and len(rows := pd.concat(kept, ignore_index=True)):
        yield found(rows)


def _strings(stretches: pd.Series) -> pd.Series:
    """Fingerprints of all ``LENGTH``-byte strings of every stretch."""
    out = []
    for stretch in stretches:
        start = np.arange(len(stretch) - LENGTH + 1)
        out.append(Prints(np.frombuffer(stretch, np.uint8))(start, start + LENGTH).view(np.int64))
    return pd.Series(out)


def _cut(text: str | None, first: list[int] | None, last: list[int] | None) -> tuple[bytes, int, int, int]:
    """What is left of ``text`` as bytes, its size, the bytes removed and the runs they form."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if first is None or not len(first):
        return data, len(data), 0, 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.asarray(last) + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``. Strings are compared as UTF-8 bytes within and across
    documents, on the input as it is; no string crosses documents, and every occurrence goes.
    Returns per row ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and ``kept``, the
    remaining bytes.

    Null and empty texts have no bytes; texts under 200 bytes keep all. Repeated rows count
    as documents, so they repeat each other. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    lists = over_slices(
        _anchors, "anchor array<bigint>, stretch array<bigint>, first array<int>, last array<int>", F.col("text")
    )
    (
        keyed.select("key", lists.alias("a"))
        .select("key", F.explode(F.arrays_zip("a.anchor", "a.stretch", "a.first", "a.last")).alias("a"))
        .select("key", "a.*")
        .write.parquet(f"{folder}/anchors")
    )
    anchors = spark.read.parquet(f"{folder}/anchors")
    met = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("s0"), F.max("stretch").alias("s1"))
    anchors.join(met.where("n > 1").select("anchor", (F.col("s0") == F.col("s1")).alias("alike")), "anchor").write.parquet(
        f"{folder}/shared"
    )
    shared = spark.read.parquet(f"{folder}/shared")
    # One stretch of each kind is compared with the others around its anchor.
    kinds = (
        shared.where(~F.col("alike"))
        .groupBy("anchor", "stretch")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last")).alias("one"))
    )
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    whole = shared.where("alike").select("key", "first", "last").union(
        shared.where(~F.col("alike")).join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi")
        .select("key", "first", "last")
    )
    wanted = kinds.groupBy("one.key").agg(F.collect_list(F.struct("anchor", "one.first", "one.last")).alias("parts"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [text.encode("utf-8", "surrogatepass") for text in batch["text"]]
            spans = zip(parts, batch["first"], batch["last"], strict=True)
            cut = [data[a : b + LENGTH] for data, first, last in spans for a, b in zip(first, last, strict=True)]
            columns = {name: np.concatenate(batch[name].tolist()) for name in ("anchor", "first")}
            yield pd.DataFrame({"key": np.repeat(batch["key"], batch["first"].str.len()), **columns, "bytes": cut})

    wanted = wanted.select("key", "parts.anchor", "parts.first", "parts.last")
    texts = keyed.select("key", "text").join(wanted, "key").dropDuplicates(["key"])
    texts.mapInPandas(extract, "key long, anchor long, first int, bytes binary").write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")
    many = stretches.groupBy("anchor").count().where(F.col("count") > SHARD_STRETCHES).select("anchor")
    few = stretches.join(many, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    indexed = few.mapInPandas(_search, "key long, first int, last int")
    strings = (
        stretches.join(many, "anchor", "left_semi")
        .select("key", "first", F.posexplode(F.pandas_udf(_strings, "array<bigint>")("bytes")).alias("i", "string"))
        .select("key", (F.col("first") + F.col("i")).alias("first"), "string")
    )
    again = strings.groupBy("string").count().where("count > 1").select("string")
    single = strings.join(again, "string", "left_semi").select("key", "first", F.col("first").alias("last"))
    marks = whole.union(indexed).union(single).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("marks"))

    def cut(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = [_cut(*row) for row in zip(texts, first, last, strict=True)]
        return pd.DataFrame(
            [(n, gone, runs, hashlib.sha256(kept).hexdigest(), kept) for kept, n, gone, runs in rows],
            columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )

    result = F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    joined = keyed.join(marks, "key", "left")
    return joined.select("doc_id", result("text", "marks.first", "marks.last").alias("r")).select("doc_id", "r.*")
