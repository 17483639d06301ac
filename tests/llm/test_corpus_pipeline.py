"""Stages of the corpus pipeline on rows with missing and repeated ids, made up for these tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from bodega.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def rows(*texts: tuple[int | None, str | None]) -> list[tuple]:
    return [(i, text, "en", "a", len(text or "")) for i, text in texts]


def numbers(first: int) -> str:
    return " ".join(f"w{n}" for n in range(first, first + 40))


def test_near_copies_keep_one_row_of_each_document(spark):
    given = rows(
        (5, numbers(0)), (5, numbers(0)), (3, numbers(0) + " end"), (5, numbers(100)), (7, numbers(200)), (7, numbers(200)),
        (None, numbers(0)), (None, numbers(300)), (None, None), (8, ""), (9, ""), (9, ""), (10, None),
    )
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(given, DOCS).repartition(3), "")
    assert Counter(map(tuple, kept.collect())) == Counter(set(given) - {given[0]})


def test_passages_are_searched_once(spark, tmp_path, capsys):
    given = rows((1, numbers(0)), (2, numbers(0) + " end"), (3, numbers(500)), (4, None))
    spark.createDataFrame([(1, numbers(0))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.cut_benchmark_passages(spark, spark.createDataFrame(given, DOCS), str(tmp_path))
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2  # the search, and the cut
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {2: " end", 3: numbers(500), 4: None}


def test_mix_takes_rows_without_or_with_repeated_ids(spark):
    given = rows((None, "a b c"), (None, "d e"), (1, "f g h i"), (1, "j"), (2, "k l"), (2, "k l"), (3, None))
    docs = spark.createDataFrame(given, DOCS).repartition(3)
    mixed = list(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect()))
    expected = Counter()
    for r in mixing.mix_documents(docs, carried=("text",)).collect():
        expected[r["doc_id"], r["text"]] += r["copies"]
    assert Counter(r[:2] for r in mixed) == +expected
    assert len(set(mixed)) == len(mixed) == len(given)
