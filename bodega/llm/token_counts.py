"""Count the subword tokens of documents without encoding them.

A word has as many tokens as its best split into pieces of an existing vocabulary, best
by the sum of unigram scores. The distinct words of a slice of documents are put into a
trie, level by level; the best score and its number of pieces are computed once for each
node, that is for each prefix that words share, and the nodes where words end hold their
counts. Every document then adds up the counts of its words.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.pieces import WORD_START, PieceTable, code_points, fingerprints, read_pieces
from bodega.llm.slices import over_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Longer words take a path that keeps one row of states instead of a table of prefixes.
TABLE_CHARS = 48
# A character that no piece holds is spelled in bytes, each at this score.
BYTE_SCORE = -14.0


def rank_scores(n: int) -> np.ndarray:
    """Log probabilities for pieces in order of generality: the weight of rank r is 1 / (r + 10)."""
    weight = 1 / (np.arange(n) + 10.0)
    return np.log(weight / weight.sum())


class PieceCounter:
    """Number of pieces in the best split of words."""

    def __init__(self, pieces: list[str]):
        self.table, self.scores = PieceTable(pieces), rank_scores(len(pieces))
        self.number = {p: i for i, p in enumerate(pieces)}

    def long_word(self, word: str) -> int:
        """The same recursion for one long word, in memory that grows with its length."""
        best, count = [0.0], [0]
        for end in range(1, len(word) + 1):
            top = None
            for start in range(max(0, end - self.table.longest), end):
                piece = self.number.get(word[start:end])
                if piece is not None:
                    option = (best[start] + self.scores[piece], -count[start] - 1)
                    top = option if top is None or option > top else top
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            if word[end - 1] not in self.number:
                option = (best[-1] + BYTE_SCORE * size, -count[-1] - size)
                top = option if top is None or option > top else top
            best.append(top[0])
            count.append(-top[1])
        return count[-1]

    def count(self, words: list[str]) -> np.ndarray:
        """Pieces of each word of a sorted list without repeats."""
        out = np.zeros(len(words), np.int64)
        length = np.fromiter(map(len, words), np.int64, len(words))
        short = np.flatnonzero(length <= TABLE_CHARS)
        for i in np.flatnonzero(length > TABLE_CHARS):
            out[i] = self.long_word(words[i])
        if len(short):
            out[short] = self._trie([words[i] for i in short], length[short])
        return out

    def _trie(self, words: list[str], length: np.ndarray) -> np.ndarray:
        width = int(length.max(initial=0))
        codes, prints = code_points(words, width), fingerprints(words, width)
        # Sorted words share a node with the word before as far as their prefixes agree.
        own = np.ones(codes.shape, bool)
        own[1:] = np.logical_or.accumulate(codes[1:] != codes[:-1], axis=1)
        best, count = np.zeros((len(words), width + 1)), np.zeros((len(words), width + 1), np.int32)
        for end in range(1, width + 1):
            reach = np.flatnonzero(length >= end)
            fresh = own[reach, end - 1]
            fresh[:1] = True
            # A node may begin at a word that is too short to be in ``reach``.
            fresh[1:] |= np.diff(reach) > 1
            node = reach[fresh]
            top, pieces = np.full(len(node), -np.inf), np.zeros(len(node), np.int32)
            for start in range(max(0, end - self.table.longest), end):
                piece = self.table.between(prints[node], start, end)
                hit = np.flatnonzero(piece >= 0)
                score, size = best[node[hit], start] + self.scores[piece[hit]], count[node[hit], start] + 1
                better = (score > top[hit]) | ((score == top[hit]) & (size < pieces[hit]))
                top[hit[better]], pieces[hit[better]] = score[better], size[better]
                if start == end - 1:
                    bare = np.flatnonzero(piece < 0)
                    code = codes[node[bare], end - 1]
                    n_bytes = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
                    score, size = best[node[bare], start] + BYTE_SCORE * n_bytes, count[node[bare], start] + n_bytes
                    better = (score > top[bare]) | ((score == top[bare]) & (size < pieces[bare]))
                    top[bare[better]], pieces[bare[better]] = score[better], size[better]
            shared = np.cumsum(fresh) - 1
            best[reach, end], count[reach, end] = top[shared], pieces[shared]
        return count[np.arange(len(words)), length]

    def documents(self, texts: list[str]) -> pd.DataFrame:
        """Words and tokens of each text."""
        words = [WORD.findall(text) for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        number, distinct = pd.factorize(np.array([w for part in words for w in part], object), sort=False)
        order = sorted(range(len(distinct)), key=distinct.__getitem__)
        counts = np.zeros(len(distinct), np.int64)
        counts[order] = self.count([WORD_START + distinct[i] for i in order])
        doc = np.repeat(np.arange(len(texts)), sizes)
        tokens = np.bincount(doc, weights=counts[number], minlength=len(texts)).astype(np.int64)
        return pd.DataFrame({"n_words": sizes, "n_tokens": tokens})


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the folder of the vocabulary file; by default the ``TOKENIZER_DIR``
    variable names it. Its pieces (some 32,000) are the only thing sent to the tasks.
    Null and empty texts have no tokens; white space has none of its own. Repeated rows
    each give a row; other columns are ignored.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(read_pieces(vocabulary)))
    counts = over_slices(
        lambda texts: counter.value.documents(texts), "n_words bigint, n_tokens bigint", F.col("text")
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
