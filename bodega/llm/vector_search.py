"""Exact top-k search by inner product: tiled matrix products and merged partial lists.

Vectors are packed into blocks. Every block of queries meets every block of candidates
once, as one matrix product in one task; the task keeps the ``k`` best of each query,
and these short lists are merged in two steps. Memory per task is that of one tile,
whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bodega.session import run_folder

QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
# Lists merged at once in the first merging step.
FAN_IN = 16
# Products whose sums stay below this are exact in double precision.
EXACT = float(1 << 53)


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    return pd.DataFrame(
        {
            "dim": [rows["dim"].iat[0]],
            "block": [rows["block"].iat[0]],
            "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
            "cells": [np.stack(rows["cells"].to_numpy()).astype(np.int64).tobytes()],
        }
    )


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``(dim, block, ids, cells)``: about ``size`` vectors of one length per row."""
    counts = vectors.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    dealt = vectors.join(counts, "dim").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    return dealt.groupBy("dim", "block").applyInPandas(_pack, "dim int, block long, ids binary, cells binary")


def tile_top(queries: np.ndarray, q_ids: np.ndarray, vectors: np.ndarray, v_ids: np.ndarray, k: int) -> tuple:
    """The ``k`` best candidates of each query in one tile, ties to the smaller id.

    Returns parallel arrays of query id, vector id and score. ``v_ids`` is ascending.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if largest < EXACT:
        scores = (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    else:
        scores = queries @ vectors.T
    lowest = np.iinfo(np.int64).min
    scores[q_ids[:, None] == v_ids[None, :]] = lowest
    n = scores.shape[1]
    if n > k:
        kth = np.partition(scores, n - k, axis=1)[:, n - k]
        row, col = np.nonzero(scores >= kth[:, None])
    else:
        row, col = np.nonzero(np.ones_like(scores, bool))
    value = scores[row, col]
    order = np.lexsort((v_ids[col], -value, row))
    row, col, value = row[order], col[order], value[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = (place < k) & (value > lowest)
    return q_ids[row[keep]], v_ids[col[keep]], value[keep]


def top_k(embeddings: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` nearest rows of every row whose ``vec_id`` is divisible by ``every``.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored. Each
    component ``x`` becomes ``floor(scale * x)``; the score is the inner product. Returns
    ``query_id, rank, vec_id, score`` with ranks from 1 and ties to the smaller id.

    Vectors that are null or hold a null or non-finite component take no part, nor do
    rows without an id. Only vectors of the same length are compared. Rows that repeat an
    id with the same vector count once; a query's own id is never among its results. With
    fewer than ``k`` candidates all are returned.
    """
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (
        embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), cells.alias("cells"))
        .withColumn("dim", F.size("cells"))
        .dropDuplicates(["vec_id", "cells"])
    )
    # Packed once and kept in the shared folder: every tile reads the same blocks.
    folder = run_folder(embeddings.sparkSession, "vector-blocks")
    _blocks(vectors.where(F.col("vec_id") % every == 0), QUERY_BLOCK).write.parquet(f"{folder}/queries")
    _blocks(vectors, VECTOR_BLOCK).write.parquet(f"{folder}/vectors")
    read = embeddings.sparkSession.read
    queries = read.parquet(f"{folder}/queries").toDF("dim", "q_block", "q_ids", "q_cells")
    shards = read.parquet(f"{folder}/vectors").join(
        queries.groupBy("dim").agg(F.collect_list("q_block").alias("q_blocks")), "dim"
    )
    tiles = shards.withColumn("q_block", F.explode("q_blocks")).drop("q_blocks").join(queries, ["dim", "q_block"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch.itertuples(index=False):
                q_ids, v_ids = np.frombuffer(t.q_ids, np.int64), np.frombuffer(t.ids, np.int64)
                q = np.frombuffer(t.q_cells, np.int64).reshape(len(q_ids), t.dim)
                v = np.frombuffer(t.cells, np.int64).reshape(len(v_ids), t.dim)
                for at in range(0, len(q_ids), 256):
                    found = tile_top(q[at : at + 256], q_ids[at : at + 256], v, v_ids, k)
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True))).assign(block=t.block)

    lists = tiles.mapInPandas(search, "query_id long, vec_id long, score long, block long")

    def best(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    merged = best(lists.withColumn("branch", F.floor(F.col("block") / FAN_IN)), "query_id", "branch")
    return best(merged, "query_id").select("query_id", "rank", "vec_id", "score")
