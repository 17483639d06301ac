"""Clean a document corpus and mix it: the stages in order, each written before the next.

Toxic documents go, then all but one of each group of near copies; passages of benchmark
items are cut out, secrets are masked, and the rest is mixed from its sources by weight.
Every stage takes and returns whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm import decontamination, mixing, near_duplicates, secret_scan, toxicity
from bodega.session import run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SECRET_MARK = "[SECRET]"


def _masked(mark: str):
    def mask(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series(
            [secret_scan.redacted(*row, mark) for row in zip(texts, starts, ends, strict=True)], dtype=object
        )

    return F.pandas_udf(mask, "string")


def _with_text(docs: DataFrame, text, changed) -> DataFrame:
    """``docs`` with ``text`` where ``changed``, and its length beside it."""
    new = docs.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    length = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
    return new.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned lexicon doesn't find toxic; null and empty texts stay."""
    lexicon = toxicity.learn_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs.select(*COLUMNS), lexicon).where(F.col("toxicity.score") < 0.5).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of near copies.

    Texts without words copy nothing and stay; so do rows without an id. Of rows with the
    same id and text one stays; rows with the same id and other texts are other documents.
    """
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("key"))
    named = keyed.where(F.col("doc_id").isNotNull())
    classes = near_duplicates.near_duplicate_classes(named.select(F.col("key").alias("doc_id"), "text"))
    copies = classes.toDF("key", "class_id").distinct().join(named.select("key", "doc_id").distinct(), "key")
    first = copies.groupBy("class_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    nameless = keyed.where(F.col("doc_id").isNull()).select("key").distinct()
    return keyed.dropDuplicates(["key"]).join(first.union(nameless), "key", "left_semi").select(*COLUMNS)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items; nothing else changes.

    A document that is nothing but such passages goes.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_passages(docs.select(*COLUMNS), benchmark)
    kept = found.where((F.col("passages.n_hit") == 0) | (F.col("passages.n_hit") < F.col("passages.n_words")))
    text = _masked("")("text", "passages.starts", "passages.ends")
    return _with_text(kept, text, F.col("passages.n_hit") > 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mark, encoded ones included."""
    found = secret_scan.scan_secrets(docs.select(*COLUMNS))
    text = _masked(SECRET_MARK)("text", "secrets.starts", "secrets.ends")
    return _with_text(found, text, F.size("secrets.starts") > 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each as many times as it is taken, numbered by ``copy``.

    Equal rows are numbered together.
    """
    # Ids may be missing or repeated, so rows are told apart by all that they hold.
    keyed = docs.select(*COLUMNS, F.md5(F.to_json(F.struct(*COLUMNS))).alias("key"))
    taken = mixing.mix_documents(keyed, carried=("key",)).where("copies > 0")
    copies = taken.groupBy("key").agg(F.sum("copies").cast("int").alias("copies"))
    mixed = keyed.dropDuplicates(["key"]).join(copies, "key")
    return mixed.select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def written(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Name and result of every stage, written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the training mix."""
    return list(written(spark, sf_dir))[-1][1]
