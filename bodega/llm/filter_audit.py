"""Show how quality filters overlap, in every order that they could be applied.

Documents stream through as micro-batches of files. Four filters look at one text alone; the
fifth, for exact copies, needs the smallest id that any document with this text has. That id is
kept as state by the text's digest, a few dozen digests to a page. When a smaller id arrives later,
the document that held the place before turns out to be a copy: it is taken back from the counter
of the filters it was known to fail, and counted again with the copy filter among them. Each
micro-batch leaves one small table of changes to the counters; their sum is what the whole corpus
holds, and the report is derived from it. A stopped stream goes on from its checkpoint.

The state grows with the number of different texts, by about 100 bytes each. Spark keeps it in the
executors' memory unless ``spark.sql.streaming.stateStore.providerClass`` names its RocksDB provider.

Copies within a batch of rows are settled before the shuffle, so that a text with a large share
of all rows sends few of them to the task that holds its state.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bodega.session import run_folder

FILTERS = "ABCDE"
COPY = "E"
BLANKS = " \t\n\x0b\f\r"
# Texts whose state is read and written together.
PAGE_TEXTS = 64


def failed_alone(text: Column) -> Column:
    """The letters of the filters A to D that a text fails."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    n_words = F.when(trimmed == "", 0).otherwise(F.size(words))
    fails = {
        "A": n_words < 200,
        "B": F.size(F.array_distinct(words)) * 100 < n_words * 50,
        "C": F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 100 > F.length(text).cast("long") * 3,
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat(*(F.when(fail, name).otherwise("") for name, fail in fails.items()))


def settle_copies(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the documents of a batch, and keep of each text those that may be its first.

    Rows with ``counted`` are changes to a counter. They need no state, so they go to any key.
    The others are documents, counted already as if they copied nothing. Rows come in with
    ``counted`` if they have no id.
    """
    for rows in batches:
        if rows.empty:
            continue
        named = rows[~rows["counted"]]
        later = named["doc_id"] > named.groupby("print")["doc_id"].transform("min")
        rows.loc[later[later].index, "counter"] = COPY + named.loc[later, "counter"]
        changes = rows["counter"].value_counts(sort=False)
        any_page = {"page": rows["page"].iloc[0], "print": "", "doc_id": 0, "counted": True}
        yield pd.DataFrame({**any_page, "counter": changes.index, "n": changes.to_numpy()})
        yield named[~later].groupby([*any_page, "counter"], as_index=False, sort=False)["n"].sum()


def update_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters by new documents of a page; its state is each text's smallest id.

    With the id are kept the counters of the documents that have it: one, unless rows repeat an
    id. The state is JSON, by digest. A text's only document changes nothing more.
    """
    page, changes = json.loads(state.get[0]) if state.exists else {}, Counter()
    for rows in batches:
        for text, doc_id, counted, counter, n in zip(*(rows[c].tolist() for c in ("print", "doc_id", "counted", "counter", "n")), strict=True):
            if counted:
                changes[counter] += n
                continue
            first, held = page.get(text, (None, {}))
            copies = {}
            if first is None or doc_id < first:
                copies, held = held, {}
                page[text] = doc_id, held
            if first is None or doc_id <= first:
                held[counter] = held.get(counter, 0) + n
            else:
                copies = {counter: n}
            for copy, m in copies.items():
                changes[copy] -= m
                changes[COPY + copy] += m
    if page:
        state.update((json.dumps(page),))
    if changes:
        yield pd.DataFrame({"counter": list(changes), "n": list(changes.values())})


def count_failures(docs: DataFrame, labels: DataFrame, folder: str, pages: int) -> DataFrame:
    """Run the stream ``docs`` over all files there are; documents by part, label and filters failed.

    ``folder`` keeps the checkpoint and the counters, so a later run with the same folder and
    the same number of ``pages`` only reads files that are new.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled")).agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic"))
    )
    text = F.coalesce("text", F.lit(""))
    alone = docs.select(
        F.coalesce(F.col("doc_id"), F.lit(0)).cast("long").alias("doc_id"),
        F.col("doc_id").isNull().alias("counted"),
        F.sha2(text.cast("binary"), 256).alias("print"),
        F.coalesce("lang", F.lit("")).alias("part"),
        failed_alone(text).alias("failed"),
    )
    marks = [F.coalesce(c, F.lit(0)).cast("string") for c in ("quality", "toxic")]
    rows = alone.join(known, (F.col("doc_id") == F.col("labelled")) & ~F.col("counted"), "left").select(
        F.pmod(F.xxhash64("print"), F.lit(pages)).alias("page"), "print", "doc_id", "counted", F.concat_ws(":", "failed", *marks, "part").alias("counter"), F.lit(1).cast("long").alias("n")
    )
    changes = (
        rows.mapInPandas(settle_copies, rows.schema)
        .groupBy("page")
        .applyInPandasWithState(update_first, "counter string, n long", "texts string", "append", GroupStateTimeout.NoTimeout)
    )

    def add(batch: DataFrame, number: int) -> None:
        summed = batch.groupBy("counter").agg(F.sum("n").alias("n"))
        summed.write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    stream = changes.writeStream.foreachBatch(add).option("checkpointLocation", f"{folder}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()
    parts = F.split("counter", ":", 4)
    summed = spark.read.schema("counter string, n long, batch long").parquet(f"{folder}/changes").groupBy("counter").agg(F.sum("n").alias("n"))
    return summed.where("n != 0").select(
        parts[3].alias("part"), parts[0].alias("failed"), (parts[1] == "1").alias("good"), (parts[2] == "1").alias("toxic"), "n"
    )


def every_order(counted: DataFrame) -> DataFrame:
    """The report: what each filter does at each step of every order, by part."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [
        F.struct(F.lit(order).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(order[i]).alias("own"), F.lit(order[:i]).alias("earlier"))
        for order in orders
        for i in range(len(order))
    ]
    # At most 32 rows a part: one for each set of failed filters.
    sets = counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    )
    fails = F.contains("failed", "own")
    gone = F.expr("translate(failed, earlier, '') != failed")
    # Of all orders, each filter that a document fails comes first among them in an equal share.
    shared = F.expr(f"n * {len(orders)} div greatest(length(failed), 1)")
    totals = {
        "kept": (~fails & ~gone, F.col("n")),
        "removed": (fails & ~gone, F.col("n")),
        "redundant": (fails & gone, F.col("n")),
        "unique_fails": (F.col("failed") == F.col("own"), F.col("n")),
        "good_lost": (fails & ~gone, F.col("good")),
        "toxic_lost": (fails & ~gone, F.col("toxic")),
        "shapley": (fails, shared),
    }
    return (
        sets.select("*", F.explode(F.array(*steps)).alias("at"))
        .select("part", "failed", "n", "good", "toxic", "at.*")
        .groupBy("part", "filter_order", "step")
        .agg(*(F.sum(F.when(which, value).otherwise(0)).cast("long").alias(name) for name, (which, value) in totals.items()))
    )


def audit_filters(docs: DataFrame, labels: DataFrame, expected: int) -> DataFrame:
    """What five filters remove from ``docs`` in each of their 120 orders, by ``lang``.

    ``docs`` is a stream with ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. ``expected`` is about how many documents there are, which sets how the state is divided
    and no result. Filters: A fewer than 200 words; B under half of them distinct; C more than 3 % capitals;
    D any of ``#$%&*|``; E the text of a smaller id. One row for each part, order and step: documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (failing, but gone before), ``unique_fails`` (failing
    no other filter), ``good_lost`` and ``toxic_lost`` (removed ones with that label), and ``shapley``, what the
    filter removes summed over all orders.

    A null text is empty, a null ``lang`` an empty one. A document without an id copies nothing, and
    rows that repeat an id don't copy each other. Of labels that repeat an id, any that is 1 counts.
    No documents give no rows. Other columns are ignored.
    """
    return every_order(count_failures(docs, labels, run_folder(docs.sparkSession, "filter-audit"), expected // PAGE_TEXTS + 1))
