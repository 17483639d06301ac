"""Score documents with a subword model that sums over all segmentations.

The pieces come from an existing vocabulary; their probabilities are learned here from
the distinct words of the training documents, by expectation maximisation. The subword
probability of a word is the sum over every way to spell it in pieces, computed by the
forward recursion in log space. A word as a whole is one more way, weighed by how often
training has it, so frequent words don't pay for being spelled.

Word counts differ by group (language, say). A text's probability is the sum over the
groups, and over all of training as one, of the probability that the group writes it.

Texts repeat their own words. So a text is drawn from an urn: each word that it has used
is put back with one more of its kind, next to ``URN`` words in the shares that training
has. The probability of a whole text then depends on its word counts, not on their order.

Words are scored once each, not once per occurrence. The most frequent ones (at most
``FREQUENT``) are sent to the tasks that read the texts; all others meet their scores in
a join on the word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.llm.pieces import WORD_START, PieceTable, fingerprints, read_pieces
from bodega.llm.slices import over_slices
from bodega.llm.token_counts import TABLE_CHARS, rank_scores
from bodega.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
WORD_PATTERN = re.compile(WORD)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FREQUENT = 200_000
ROUNDS = 2
# Words in the urn before a text begins.
URN = 3000.0
# Words whose segmentations are worked out at once.
WORDS_AT_ONCE = 50_000
# Groups with word counts of their own: the largest ones, at most this many.
GROUPS = 8
# Every piece counts as seen this often beyond its expected count.
SMOOTHING = 0.1
# A character that no piece holds: one shared probability, spread over all code points.
CODE_POINTS = math.log(0x110000)


def _log_sum(options: list[np.ndarray]) -> np.ndarray:
    stacked = np.stack(options)
    top = stacked.max(axis=0)
    safe = np.where(np.isfinite(top), top, 0.0)
    with np.errstate(divide="ignore"):
        return safe + np.log(np.exp(stacked - safe).sum(axis=0))


class Lattice:
    """All segmentations of words into pieces; the last score is that of unknown characters."""

    def __init__(self, pieces: list[str], scores: np.ndarray):
        self.table, self.scores = PieceTable(pieces), scores
        self.number = {p: i for i, p in enumerate(pieces)}
        self.unknown = len(pieces)

    def _edges(self, words: list[str], width: int) -> dict[tuple[int, int], np.ndarray]:
        prints = fingerprints(words, width)
        edges = {
            (start, end): self.table.between(prints, start, end)
            for end in range(1, width + 1)
            for start in range(max(0, end - self.table.longest), end)
        }
        for end in range(1, width + 1):
            single = edges[end - 1, end]
            single[single < 0] = self.unknown
        return {span: piece for span, piece in edges.items() if (piece >= 0).any()}

    def _values(self, piece: np.ndarray) -> np.ndarray:
        value = np.where(piece >= 0, self.scores[piece], -np.inf)
        return np.where(piece == self.unknown, value - CODE_POINTS, value)

    def _same_length(self, words: list[str], weights: np.ndarray | None, counts: np.ndarray | None) -> np.ndarray:
        width = len(words[0])
        edges = self._edges(words, width)
        values = {span: self._values(piece) for span, piece in edges.items()}
        forward = [np.zeros(len(words))]
        for end in range(1, width + 1):
            forward.append(_log_sum([forward[s] + v for (s, e), v in values.items() if e == end]))
        if counts is not None:
            backward = {width: np.zeros(len(words))}
            for start in range(width - 1, -1, -1):
                backward[start] = _log_sum([backward[e] + v for (s, e), v in values.items() if s == start])
            for (start, end), piece in edges.items():
                used = np.flatnonzero(piece >= 0)
                share = forward[start] + values[start, end] + backward[end] - forward[width]
                counts += np.bincount(piece[used], np.exp(share[used]) * weights[used], len(counts))
        return forward[width]

    def long_word(self, word: str, weight: float = 0.0, counts: np.ndarray | None = None) -> float:
        """One word of any length; the same recursion with one number per position."""

        def edges(start: int) -> Iterator[tuple[int, int, float]]:
            for end in range(start + 1, min(len(word), start + self.table.longest) + 1):
                piece = self.number.get(word[start:end])
                if piece is not None:
                    yield end, piece, float(self.scores[piece])
            if word[start] not in self.number:
                yield start + 1, self.unknown, float(self.scores[-1]) - CODE_POINTS

        backward = [0.0] * (len(word) + 1)
        for start in range(len(word) - 1, -1, -1):
            options = [backward[end] + value for end, _, value in edges(start)]
            top = max(options)
            backward[start] = top + math.log(sum(math.exp(o - top) for o in options))
        if counts is not None:
            reach = [1.0] + [0.0] * len(word)  # probability that a segmentation passes here
            for start in range(len(word)):
                for end, piece, value in edges(start) if reach[start] else ():
                    share = reach[start] * math.exp(value + backward[end] - backward[start])
                    reach[end] += share
                    counts[piece] += share * weight
        return backward[0]

    def score(self, words: list[str], weights: np.ndarray | None = None, counts: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word over all its segmentations.

        With ``counts``, the expected uses of every piece, times ``weights``, are added to it.
        """
        words = [WORD_START + w for w in words]
        length = np.fromiter(map(len, words), np.int64, len(words))
        out = np.zeros(len(words))
        for width in np.unique(length[length <= TABLE_CHARS]):
            at = np.flatnonzero(length == width)
            out[at] = self._same_length([words[i] for i in at], None if weights is None else weights[at], counts)
        for i in np.flatnonzero(length > TABLE_CHARS):
            out[i] = self.long_word(words[i], 0.0 if weights is None else float(weights[i]), counts)
        return out


def drawn(logs: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Log weight in the urn of a word that a text has used ``before`` times; ``logs`` is its first one."""
    again, out = np.flatnonzero(before), logs.copy()
    out[again] = np.log(np.exp(logs[again]) + before[again])
    return out


class FrequentWords:
    """Sums over the most frequent words of texts; the other words are handed back."""

    def __init__(self, words: pd.DataFrame, floor: int, models: int):
        """``words`` has ``word``, training count ``c0`` and ``p``, a log weight in the urn of each model."""
        self.index, self.seen = pd.Index(words["word"], dtype=object), words["c0"].to_numpy() > 0
        self.base = np.log10((words["c0"].to_numpy() + 1) / floor)
        # One row for each model, so that a model's weights lie together.
        self.p = np.ascontiguousarray(np.array(words["p"].tolist(), float).reshape(len(words), models).T)

    def sums(self, texts: list[str]) -> pd.DataFrame:
        split = [WORD_PATTERN.findall(text) for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        flat = np.array([w for words in split for w in words], object)
        number, distinct = pd.factorize(flat)
        doc = np.repeat(np.arange(len(texts)), sizes)
        # How often the text has used each word before.
        before = pd.Series(doc * max(1, len(distinct)) + number)
        before = before.groupby(before, sort=False).cumcount().to_numpy()
        at = self.index.get_indexer(distinct)[number]
        hit = at >= 0
        others = np.cumsum(np.bincount(doc[~hit], minlength=len(texts)))[:-1]

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc[hit], weights=values, minlength=len(texts))

        known, used = at[hit], before[hit]
        size_of_urn = np.array([math.lgamma(URN + n + 1) - math.lgamma(URN) for n in sizes.tolist()])
        logs = [total(drawn(p[known], used)) - size_of_urn for p in self.p]
        return pd.DataFrame(
            {
                "tokens": sizes,
                "known": total(self.seen[known]).astype(np.int64),
                "base": total(self.base[known]),
                "p": list(np.stack(logs, axis=1)),
                "rest": np.split(flat[~hit], others),
                "before": np.split(before[~hit], others),
            }
        )


def _at_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in fewer, larger ones."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        kept.append(batch)
        if sum(map(len, kept)) >= WORDS_AT_ONCE:
            yield pd.concat(kept, ignore_index=True)
            kept = []
    if kept:
        yield pd.concat(kept, ignore_index=True)


def _frequent(words: DataFrame) -> DataFrame:
    """The most frequent of ``words``, at most ``FREQUENT``: all that occur often enough."""
    step = F.floor(F.log2("n") * 8)
    least, total = None, 0
    # Some hundred steps at most, as counts are below 2 ** 63.
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > FREQUENT:
            break
        least = row["step"]
    return words.where(step >= least if least is not None else F.lit(False))


def small_letters(text: Column) -> Column:
    """``text`` with A to Z made small; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)


def learn_pieces(words: DataFrame, pieces: list[str]) -> Lattice:
    """Piece probabilities from a column ``word`` of distinct words, each counting once.

    Words that a model hasn't seen resemble the many rare ones, not the few frequent ones.
    """
    scores = np.append(rank_scores(len(pieces)), math.log(1e-9))
    for _ in range(ROUNDS):
        lattice = words.sparkSession.sparkContext.broadcast(Lattice(pieces, scores))

        def expect(batches: Iterator[pd.DataFrame], lattice=lattice) -> Iterator[pd.DataFrame]:
            counts = np.zeros(len(pieces) + 1)
            for batch in _at_once(batches):
                lattice.value.score(batch["word"].tolist(), np.ones(len(batch)), counts)
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"piece": used, "n": counts[used]})

        # One row for each piece of the vocabulary comes back, and the end of each word.
        expected = words.select("word").mapInPandas(expect, "piece int, n double")
        counts = np.full(len(pieces) + 1, SMOOTHING)
        for piece, n in expected.groupBy("piece").agg(F.sum("n")).collect():
            counts[piece] += n
        scores = np.log(counts / counts.sum())
        lattice.unpersist()
    return Lattice(pieces, scores)


def score_documents(
    docs: DataFrame, held_out: Column, group: Column | None = None, vocabulary: str | None = None
) -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``held_out`` is false.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` and ``group`` are made of its columns.
    A text's tokens are its words (A to Z made small) and one end. Returns one row per
    document: ``doc_id, held_out, n_tokens, n_known`` (tokens that training holds),
    ``train_tokens``, ``base_score`` (a word unigram model with one added to each count) and
    ``score``. The group of a text isn't used to score it, only to learn from it.

    Null and empty texts have just the end. Repeated rows each count and each give a row;
    other columns are ignored. Without training rows only the pieces' order counts.
    """
    folder = run_folder(docs.sparkSession, "language-model")
    read = docs.sparkSession.read
    group = (group if group is not None else F.lit(None)).cast("string")
    texts = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        group.alias("group"),
        small_letters(F.col("text")).alias("text"),
    )
    per_group = texts.where(~F.col("held_out")).groupBy("group").count()
    largest = per_group.where("group is not null").orderBy(F.desc("count"), "group").limit(GROUPS).collect()
    ends = [per_group.agg(F.sum("count")).first()[0] or 0, *(row["count"] for row in largest)]
    parts = [~F.col("held_out"), *(~F.col("held_out") & (F.col("group") == row["group"]) for row in largest)]
    (
        texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"), "held_out", "group")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), *(F.count_if(part).alias(f"c{i}") for i, part in enumerate(parts)))
        .write.parquet(f"{folder}/counts")
    )
    counts = read.parquet(f"{folder}/counts")
    seen = counts.agg(
        *(F.sum(f"c{i}") for i in range(len(parts))), *(F.count_if(F.col(f"c{i}") > 0) for i in range(len(parts)))
    ).first()
    tokens = [int(seen[i] or 0) + end for i, end in enumerate(ends)]
    distinct = [seen[len(parts) + i] + (end > 0) for i, end in enumerate(ends)]
    floor = tokens[0] + distinct[0] + 1
    shared = docs.sparkSession.sparkContext.broadcast(learn_pieces(counts.where("c0 > 0"), read_pieces(vocabulary)))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _at_once(batches):
            spelled = shared.value.score(batch["word"].tolist())
            p = []
            for i, (n, kinds) in enumerate(zip(tokens, distinct, strict=True)):
                with np.errstate(divide="ignore"):
                    whole = np.log(batch[f"c{i}"].to_numpy(float))
                p.append(np.logaddexp(whole, spelled + math.log(max(1, kinds))) + math.log(URN / (n + max(1, kinds))))
            yield batch[["word", "n", "c0"]].assign(p=list(np.stack(p, axis=1)))

    counts.mapInPandas(weigh, "word string, n long, c0 long, p array<double>").write.parquet(f"{folder}/words")
    words = read.parquet(f"{folder}/words")
    frequent = _frequent(words).select("word", "c0", "p").toPandas()
    table = docs.sparkSession.sparkContext.broadcast(FrequentWords(frequent, floor, len(parts)))
    sums = over_slices(
        lambda part: table.value.sums(part),
        "tokens bigint, known bigint, base double, p array<double>, rest array<string>, before array<int>",
        F.col("text"),
    )
    texts.select("doc_id", "held_out", sums.alias("s"), F.monotonically_increasing_id().alias("row")).select(
        "row", "doc_id", "held_out", "s.*"
    ).write.parquet(f"{folder}/texts")
    summed = read.parquet(f"{folder}/texts")

    def weight(log: Column) -> Column:
        return F.when(F.col("before") == 0, log).otherwise(F.log(F.exp(log) + F.col("before")))

    rare = (
        summed.select("row", F.explode(F.arrays_zip("rest", "before")).alias("r"))
        .select("row", F.col("r.rest").alias("word"), "r.before")
        .join(words, "word")
        .groupBy("row")
        .agg(
            F.count_if(F.col("c0") > 0).alias("r_known"),
            F.sum(F.log10((F.col("c0") + 1) / floor)).alias("r_base"),
            *(F.sum(weight(F.col("p")[i])).alias(f"r_p{i}") for i in range(len(parts))),
        )
    )

    def extra(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    # Half the weight goes to training as one, half to its groups by their documents.
    logs = []
    for i, end in enumerate(ends):
        share = 0.5 if i == 0 and len(ends) > 1 else 1.0 if i == 0 else 0.5 * end / sum(ends[1:])
        stop = math.log(URN * max(end, 0.1) / (tokens[i] + max(1, distinct[i])))
        logs.append(F.col("p")[i] + extra(f"r_p{i}") + stop + math.log(share))
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    score = top + F.log(sum((F.exp(x - top) for x in logs[1:]), F.exp(logs[0] - top)))
    return summed.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("tokens") + 1).alias("n_tokens"),
        (F.col("known") + extra("r_known") + int(ends[0] > 0)).alias("n_known"),
        F.lit(tokens[0]).cast("long").alias("train_tokens"),
        (F.col("base") + extra("r_base") + math.log10((ends[0] + 1) / floor)).alias("base_score"),
        (score / math.log(10)).alias("score"),
    )
