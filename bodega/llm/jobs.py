"""The corpus operators as jobs over whole tables; each takes (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm import (
    decontamination,
    filter_audit,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    periodic_runs,
    personal_data,
    repeats,
    secret_scan,
    token_counts,
    toxicity,
    vector_search,
)
from bodega.streaming.sources import stream_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by the checksum of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def _sha256_of(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources at weights 1, 2, 3."""
    return mixing.mix_documents(_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one in seven is held out from training."""
    return language_model.score_documents(_table(spark, folder, "documents"), _fold(7) == 2, F.col("lang"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that repeat."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Subword tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document by kind, with digests of where they stand."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.arrays_zip("secrets.kinds", "secrets.starts", "secrets.ends", "secrets.inner")

    def joined(values: Column) -> Column:
        return F.transform(values, lambda s: F.concat_ws(":", s["kinds"], s["starts"], s["ends"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("direct", lambda s: s["kinds"] == kind)).cast("long").alias(f"n_{kind}")

    rows = found.select("doc_id", spans.alias("spans")).withColumn("direct", F.filter("spans", lambda s: ~s["inner"]))
    return rows.select(
        "doc_id",
        *map(count, secret_scan.KINDS),
        _sha256_of(joined(F.col("direct"))).alias("base_sha256"),
        F.array_join(joined(F.col("spans")), ",").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one in five is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(docs.where(_fold(5) != 0), _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit and items found."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark")).select("doc_id", "passages.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_of(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with its probability."""
    model = language_id.learn_trigrams(_table(spark, folder, "documents"))
    return language_id.identify_languages(_table(spark, folder, "pages"), model)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of one vector in twenty."""
    return vector_search.top_k(_table(spark, folder, "embeddings"))


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one repeated most often, and digests."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    runs = found.select("doc_id", "collapsed", F.arrays_zip("starts", "lengths", "periods").alias("runs"))

    # Exponents are fractions, compared by cross products; equal ones keep the order of the runs.
    def by_exponent(a: Column, b: Column) -> Column:
        mine, other = a["lengths"] * b["periods"], b["lengths"] * a["periods"]
        before = F.struct(-mine, a["starts"], a["periods"]) < F.struct(-other, b["starts"], b["periods"])
        return F.when(before, -1).when(mine == other, F.when(a == b, 0).otherwise(1)).otherwise(1)

    top = F.get(F.array_sort("runs", by_exponent), 0)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["starts"], r["lengths"], r["periods"]), F.lit("\n")))
    return runs.select("doc_id", "collapsed", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), listed.alias("listed")).select(
        "doc_id",
        "n_runs",
        F.col("top.starts").alias("start"),
        F.col("top.lengths").alias("length"),
        F.col("top.periods").alias("period"),
        F.expr("top.lengths * 1000 div top.periods").alias("exponent_milli"),
        F.sha2(F.array_join("listed", "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document by kind, with digests of where it stands."""
    found = personal_data.scan_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = found.select("doc_id", F.arrays_zip("personal.kinds", "personal.starts", "personal.ends").alias("spans"))

    def joined(values: Column) -> Column:
        return F.transform(values, lambda s: F.concat_ws(":", s["kinds"], s["starts"], s["ends"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kinds"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kinds"].isin(*personal_data.PLAIN_KINDS))
    return spans.select(
        "doc_id",
        *map(count, personal_data.PLAIN_KINDS),
        _sha256_of(joined(plain)).alias("base_sha256"),
        F.array_join(joined(F.col("spans")), ",").alias("spans"),
    )


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from all documents in each of their 120 orders."""
    path = f"{folder}/documents.parquet"
    stored = spark.read.parquet(path)
    # Each micro-batch reads and writes most of the state, so it takes many files.
    docs = stream_files(spark, path, stored.schema, max_files_per_trigger=10_000)
    return filter_audit.audit_filters(docs, _table(spark, folder, "labels"), stored.count())
