"""Score texts for abuse with a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled texts: words, and stems of inflected words, that
stand in toxic texts far more often than chance allows. It is kept as a trie, and the
Levenshtein automaton of the trie's terms is run over the words of a text, so a term of
five or more letters is also found with one letter wrong, missing or added. A find that is
quoted or reported counts little, as judged from the words around it and the quotation
marks of its line. The weights of all terms are fitted together on the labelled texts, so
a term that only stands beside real abuse gets next to none.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.slices import bound_batches, over_slices, slices
from bodega.session import run_folder

WORD = re.compile(r"[^\W\d_]+")
# Labelled texts that the lexicon is learned from at most, chosen by a hash of the id.
TRAINING_TEXTS = 20_000
# Sentences that two texts must agree in to count as copies; all of them if they have fewer.
SKETCH = 4
LEXICON_TERMS = 2_000
STEM_LETTERS = range(4, 9)
# A term with fewer letters must be spelled right.
FUZZY_LETTERS = 5
MISSPELLED, QUOTED = 0.7, 0.2
WINDOW = 6
SHRINK = 0.05
FITTING_STEPS = 2_000
# Characters whose words are counted at once.
COUNTED_CHARS = 500_000
REPORTING = frozenset("said says called calls calling wrote writes quote quoted quoting reported reports word term".split())
ADDRESSED = frozenset("you your youre".split())
# What closes a quotation, by the mark that opened it. Within a word ’ is an apostrophe.
CLOSING = {'"': '"', "“": "”", "„": "“”", "«": "»", "‘": "’", "‚": "‘’"}
QUOTE_MARK = re.compile(r'["“”„«»‘‚\n]|’(?!\w)')


class Lexicon:
    """Weighted terms in a trie, searched by a Levenshtein automaton built as it is used.

    ``terms`` maps a word, or a stem followed by ``*``, to its strength: of the terms that a
    word may be a form of, the strongest is found. ``clean`` holds words near a term that are
    known to be harmless. ``fitted`` are the weights to score by, the strengths if not given.
    """

    def __init__(
        self,
        terms: dict[str, float],
        prior: float,
        clean: frozenset[str] = frozenset(),
        fitted: dict[str, float] | None = None,
    ):
        self.weights, self.prior, self.clean, self.fitted = terms, prior, clean, terms if fitted is None else fitted
        self.children: list[dict[str, int]] = [{}]
        self.word: list[str | None] = [None]
        self.stem: list[str | None] = [None]
        for term in sorted(terms):
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.word.append(None)
                    self.stem.append(None)
                node = self.children[node][letter]
            (self.stem if term.endswith("*") else self.word)[node] = term
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.accepts: list[tuple[str | None, float]] = []
        self.stems: list[str | None] = []
        self.known: dict[frozenset, int] = {}
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """Number of the automaton's state for trie places ``(node, edits)``."""
        places |= {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        state = frozenset(p for p in places if p[1] == 0 or (p[0], 0) not in places)
        if state not in self.known:
            self.known[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            ends = [(e, self.word[n]) for n, e in state if self.word[n] and (not e or len(self.word[n]) >= FUZZY_LETTERS)]
            edits, term = min(ends, key=lambda x: (x[0], -self.weights[x[1]], x[1]), default=(0, None))
            self.accepts.append((term, MISSPELLED if edits else 1.0))
            self.stems.append(next((self.stem[n] for n, e in state if not e and self.stem[n]), None))
        return self.known[state]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached |= {(node, 1), *((child, 1) for child in self.children[node].values())}
        return self._state(reached)

    def find(self, word: str) -> tuple[str, float] | None:
        """The term that ``word`` is a form of, and its weight; None if there is none."""
        state, best = self.start, None
        for letter in word:
            if letter not in self.steps[state]:
                self.steps[state][letter] = self._step(state, letter)
            state = self.steps[state][letter]
            if not self.states[state]:
                return best
            if (stem := self.stems[state]) and (best is None or self.weights[stem] > best[1]):
                best = stem, self.weights[stem]
        term, factor = self.accepts[state]
        if term and (factor == 1 or word not in self.clean) and (not best or self.weights[term] * factor > best[1]):
            best = term, self.weights[term] * factor
        return best

    def score(self, text: str, finds: dict[str, tuple[str, float] | None]) -> tuple[float, list[str]]:
        """Probability that ``text`` is toxic and the terms found. ``finds`` caches words."""
        found = self.evidence(text, finds)
        logit = self.prior + sum(self.fitted[term] * share for term, share in found.items())
        return 1 / (1 + math.exp(-min(30.0, logit))), sorted(found)

    def evidence(self, text: str, finds: dict[str, tuple[str, float] | None]) -> dict[str, float]:
        """The terms in ``text``, each with the share of its weight that its clearest find has."""
        low = text.lower()
        for word in set(WORD.findall(low)).difference(finds):
            finds[word] = self.find(word)
        if not any(map(finds.__getitem__, set(WORD.findall(low)))):
            return {}
        places, edges = list(WORD.finditer(low)), quotation_edges(low)
        best: dict[str, float] = {}
        for i, m in enumerate(places):
            if found := finds[m[0]]:
                near = {x[0] for x in places[max(0, i - WINDOW) : i + WINDOW + 1]}
                quoted = bisect(edges, m.start()) % 2 or near & REPORTING
                share = found[1] / self.weights[found[0]] * (QUOTED if quoted and not near & ADDRESSED else 1)
                best[found[0]] = max(share, best.get(found[0], 0.0))
        return best


def quotation_edges(text: str) -> list[int]:
    """Where quotations begin and end, in turn; one that isn't closed ends with its line."""
    edges, closing = [], ""
    for m in QUOTE_MARK.finditer(text):
        if closing:
            if m[0] in closing or m[0] == "\n":
                edges.append(m.start())
                closing = ""
        elif m[0] in CLOSING:
            edges.append(m.start())
            closing = CLOSING[m[0]]
    return edges


def _forms(texts: list[str], toxic: list[int]) -> pd.DataFrame:
    """How many toxic and clean texts hold each word and stem."""
    every, bad = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        words = set(WORD.findall(text.lower()))
        forms = words | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}
        every.update(forms)
        if label:
            bad.update(forms)
    return pd.DataFrame({"term": list(every), "bad": [bad[t] for t in every], "all": list(every.values())})


def fit_weights(found: list[dict[str, float]], toxic: list[int], terms: list[str]) -> tuple[dict[str, float], float]:
    """Weights of ``terms`` and the prior, by logistic regression on the terms ``found`` in each text.

    Weights have a Gaussian prior of variance ``1 / SHRINK`` and aren't negative: no term speaks
    for a text. Every step lowers a bound on the loss for all weights at once.
    """
    number = {term: i for i, term in enumerate(terms)}
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    term = np.array([number[t] for f in found for t in f], int)
    share = np.array([x for f in found for x in f.values()], float)
    label = np.array(toxic, float)
    weight, prior = np.zeros(len(terms)), 0.0
    total = 1 + np.bincount(row, share, len(found))
    curve = SHRINK + np.bincount(term, share * total[row], len(terms)) / 4
    for _ in range(FITTING_STEPS):
        miss = label - 1 / (1 + np.exp(-np.clip(prior + np.bincount(row, share * weight[term], len(found)), -30, 30)))
        weight = np.maximum(0, weight + (np.bincount(term, share * miss[row], len(terms)) - SHRINK * weight) / curve)
        prior += miss.sum() / (total.sum() / 4)
    return dict(zip(terms, weight.tolist(), strict=True)), float(prior)


def most_specific(terms: list[tuple[str, float, int]]) -> dict[str, float]:
    """Weights of the terms ``(term, weight, toxic texts)`` that no longer one explains.

    A stem goes if one word or longer stem that begins with it has nearly all its texts.
    """
    longer: dict[str, int] = {}
    for term, _, bad in terms:
        letters = term.removesuffix("*")
        for n in range(min(STEM_LETTERS), len(letters) + (not term.endswith("*"))):
            longer[letters[:n]] = max(bad, longer.get(letters[:n], 0))
    return {t: w for t, w, bad in terms if not t.endswith("*") or longer.get(t[:-1], 0) < 0.9 * bad}


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Lexicon:
    """Learn terms from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    At most about ``most`` labelled texts are used, picked by a hash of their id; of texts
    that copy each other about one counts. A term is kept if its share of toxic texts is
    beyond chance for as many terms as there are. Rows without a label teach nothing.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "toxicity")
    bound_batches(spark)
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # Copies and most near copies agree in their smallest sentence fingerprints; other texts
    # may share a sentence or two, but hardly all of these.
    sentences = F.filter(F.split("text", r"[.\n]"), lambda s: s.rlike(r"\S"))
    prints = F.array_sort(F.array_distinct(F.transform(sentences, lambda s: F.xxhash64(F.trim(s)))))
    sketch = F.slice(prints, 1, SKETCH)
    rows = docs.select("doc_id", "text").join(picked, "doc_id").where(F.length("text") > 0)
    rows = rows.withColumn("sketch", sketch).dropDuplicates(["sketch", "toxic"]).select("text", "toxic")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    totals = rows.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    n_bad, n_all = int(totals[0] or 0), int(totals[1])
    rate = (n_bad + 0.5) / (n_all + 1.0)

    def count(batches):
        for batch in batches:
            toxic = iter(batch["toxic"].tolist())
            for part in slices(batch["text"], COUNTED_CHARS):
                yield _forms(part, list(islice(toxic, len(part))))

    (
        rows.mapInPandas(count, "term string, bad long, all long")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
        .where(F.col("all") >= 3)
        .write.parquet(f"{folder}/counts")
    )
    counts = spark.read.parquet(f"{folder}/counts")
    # Chernoff's bound on seeing so large a toxic share by chance, over all terms.
    part = F.col("bad") / F.col("all")
    gain = F.col("all") * (
        part * F.log(part / rate)
        + F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - rate))).otherwise(0.0)
    )
    weight = F.log((F.col("bad") + 0.5) / (n_bad + 1.0)) - F.log((F.col("all") - F.col("bad") + 0.5) / (n_all - n_bad + 1.0))
    counted = counts.count()
    terms = (
        counts.where((F.col("bad") > 0) & (part > 0.5) & (gain > math.log(20.0 * max(1, counted))))
        .select("term", weight.alias("weight"), "bad")
        .orderBy(F.desc("weight"), F.length("term"), "term")
        .limit(LEXICON_TERMS)
        .collect()
    )
    kept = most_specific([tuple(t) for t in terms])
    lexicon = Lexicon(kept, math.log(rate / (1 - rate)))

    def near(batches):
        for batch in batches:
            yield batch[[t not in kept and lexicon.find(t) is not None for t in batch["term"]]]

    harmless = counts.where((~F.col("term").endswith("*")) & (part < 0.5)).select("term").mapInPandas(near, "term string")
    lexicon = Lexicon(kept, lexicon.prior, frozenset(r[0] for r in harmless.toLocalIterator()))
    shared = spark.sparkContext.broadcast(lexicon)

    def search(batches):
        for batch in batches:
            toxic = iter(batch["toxic"].tolist())
            for part in slices(batch["text"]):
                finds: dict = {}
                found = [shared.value.evidence(text, finds) for text in part]
                shares = [list(f.values()) for f in found]
                yield pd.DataFrame({"terms": list(map(list, found)), "shares": shares, "toxic": list(islice(toxic, len(part)))})

    # A few terms for each of the bounded number of training texts.
    found = rows.mapInPandas(search, "terms array<string>, shares array<double>, toxic int").collect()
    if not found:
        return lexicon
    fitted, prior = fit_weights([dict(zip(r["terms"], r["shares"], strict=True)) for r in found], [r["toxic"] for r in found], sorted(kept))
    return Lexicon(kept, prior, lexicon.clean, fitted)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with a column ``toxicity``: a struct of ``score`` (0 to 1) and ``terms``.

    Only ``text`` is read. Null and empty texts hold no terms and get the prior's score.
    An existing column ``toxicity`` is replaced; repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(texts: list[str]) -> pd.DataFrame:
        finds: dict = {}
        found = [shared.value.score(text, finds) for text in texts]
        return pd.DataFrame({"score": np.array([s for s, _ in found], float), "terms": [t for _, t in found]})

    return docs.withColumn("toxicity", over_slices(score, "score double, terms array<string>", F.col("text")))
