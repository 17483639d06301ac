"""Find passages of benchmark items in training documents, with an FM-index per shard.

Texts are compared as words: runs of ASCII digits, letters (capitals made small) and
characters beyond ASCII. A window is ``n`` consecutive words of an item; an item with
fewer words is one window as a whole. Every slice of the documents is indexed as a
sequence of word numbers, all windows are searched backwards through it at once, the
occurrences are located from sampled positions, and their spans are merged.

The benchmark travels to the tasks in blocks of at most ``BLOCK_BYTES`` of text, one
pass over the documents for each block, so its size is bounded however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.llm.fm_index import FmIndex
from bodega.llm.slices import over_slices
from bodega.llm.word_prints import byte_marks, words_of

WINDOW = 10
BLOCK_BYTES = 32_000_000
FOUND = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "first_words array<int>, end_words array<int>, starts array<int>, ends array<int>"
)

# Bytes that belong to words; capitals count as small letters.
LETTERS = byte_marks([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
LETTERS[0x41:0x5B] = LETTERS[0x61:0x7B]


class Phrases:
    """The windows of some benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        texts = [words_of(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), LETTERS)[2] for _, text in items]
        self.ids = [i for i, _ in items]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]))
        found: dict[int, dict[tuple, set[int]]] = {}
        for item, words in enumerate(texts):
            numbers = np.searchsorted(self.vocabulary, words) + 2  # 1 stands for all other words
            size = min(window, len(numbers))
            for at in range(len(numbers) - size + 1 if size else 0):
                found.setdefault(size, {}).setdefault(tuple(numbers[at : at + size].tolist()), set()).add(item)
        self.windows = {size: (np.array(list(by)), list(by.values())) for size, by in found.items()}
        self.shortest = min(self.windows, default=0)

    def number(self, words: np.ndarray) -> np.ndarray:
        """Numbers of words; 1 for words that no item has."""
        if not len(self.vocabulary):
            return np.ones(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 2, 1)

    def search(self, texts: list[str]) -> pd.DataFrame:
        """Per text: words, words hit, items found, and merged spans in characters."""
        coded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b" ".join(coded), np.uint8)
        begins = np.cumsum([0, *(len(c) + 1 for c in coded)])
        start, end, words = words_of(data, LETTERS)
        doc = np.searchsorted(begins, start, "right") - 1
        n_words = np.bincount(doc, minlength=len(texts))
        hit, items = np.zeros(len(words), bool), [set() for _ in texts]
        if len(words) and self.windows:
            numbers = self.number(words)
            # Only stretches of benchmark words at least as long as the shortest window are indexed.
            new = np.concatenate(([True], (doc[1:] != doc[:-1]) | ((numbers[1:] == 1) != (numbers[:-1] == 1))))
            run = np.cumsum(new) - 1
            kept = np.flatnonzero((np.bincount(run)[run] >= self.shortest) & (numbers > 1))
            if len(kept):
                gap = np.concatenate(([0], np.cumsum(run[kept][1:] != run[kept][:-1])))
                place = np.arange(len(kept)) + gap
                text = np.ones(place[-1] + 1, np.int64)
                text[place] = numbers[kept]
                word_at = np.zeros(len(text), np.int64)
                word_at[place] = kept
                index = FmIndex(text)
                cover = np.zeros(len(words) + 1, np.int64)
                for size, (patterns, owners) in self.windows.items():
                    which, at = index.find(patterns)
                    first = word_at[at]
                    np.add.at(cover, first, 1)
                    np.add.at(cover, first + size, -1)
                    for d, w in set(zip(doc[first].tolist(), which.tolist(), strict=True)):
                        items[d] |= owners[w]
                hit = np.cumsum(cover[:-1]) > 0
        spans = {name: [[] for _ in texts] for name in ("first_words", "end_words", "starts", "ends")}
        near = np.flatnonzero(hit)
        if len(near):
            cut = np.flatnonzero((np.diff(near) > 1) | (np.diff(doc[near]) > 0)) + 1
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            first_word = np.searchsorted(doc, np.arange(len(texts)))
            for part in np.split(near, cut):
                first, last = part[0], part[-1]
                d = doc[first]
                spans["first_words"][d].append(int(first - first_word[d]))
                spans["end_words"][d].append(int(last + 1 - first_word[d]))
                spans["starts"][d].append(int(chars[start[first]] - chars[begins[d]]))
                spans["ends"][d].append(int(chars[end[last]] - chars[begins[d]]))
        ids = [sorted({str(self.ids[i]) for i in found if self.ids[i] is not None}) for found in items]
        n_hit = np.bincount(doc, weights=hit, minlength=len(texts)).astype(np.int64)
        return pd.DataFrame({"n_words": n_words, "n_hit": n_hit, "item_ids": ids, **spans})


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The items in lists of bounded size, streamed to the driver one after another."""
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append(tuple(item))
        size += len(item[1] or "")
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``passages``: what each text shares with ``benchmark``.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. ``passages`` is a
    struct of ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``item_ids`` (of items with an occurring window, sorted as strings), and the merged
    spans: ``first_words`` and ``end_words`` count words, ``starts`` and ``ends``
    characters, end exclusive.

    Null and empty texts have no words and match nothing. An item with a null id still
    marks words but is not listed; repeated items count once. An existing column named
    ``passages`` is replaced. With an empty benchmark nothing is hit.
    """
    found = None
    for block in _blocks(benchmark):
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(block, window))
        one = over_slices(lambda texts, phrases=phrases: phrases.value.search(texts), FOUND, F.col("text"), once=True)
        found = [*(found or []), one]
    if not found:
        none = Phrases([], window)
        found = [over_slices(none.search, FOUND, F.col("text"))]
    if len(found) == 1:
        return docs.withColumn("passages", found[0])
    return docs.withColumn("passages", _merged(F.array(*found)))


def merge_blocks(row: list[dict]) -> tuple:
    """One result from those of several benchmark blocks: the union of spans and items."""
    fields = ("first_words", "end_words", "starts", "ends")
    merged: list[list[int]] = []
    for span in sorted(s for part in row for s in zip(*(part[f] for f in fields), strict=True)):
        if merged and span[0] <= merged[-1][1]:
            merged[-1][1], merged[-1][3] = max(merged[-1][1], span[1]), max(merged[-1][3], span[3])
        else:
            merged.append(list(map(int, span)))
    ids = sorted({i for part in row for i in part["item_ids"]})
    n_hit = sum(end - first for first, end, *_ in merged)
    return (row[0]["n_words"], n_hit, ids, *([m[i] for m in merged] for i in range(4)))


def _merged(parts: Column) -> Column:
    names = [field.split()[0] for field in FOUND.split(", ")]

    def merge(rows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(merge_blocks, rows), columns=names)

    return F.pandas_udf(merge, FOUND)(parts)
