"""Tell the language of web pages by fusing four kinds of evidence with Bayes' rule.

The text speaks through the likelihood of its letter trigrams under each language, the
markup through the language it declares, the address through its country suffix, and the
host through what its other pages look like. Host priors are smoothed in levels: a host
with few pages leans on its domain, a domain on all pages. They are sums over the pages'
own evidence, one grouped aggregation, so no page is scored twice and none votes for itself.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.llm.slices import over_slices
from bodega.session import run_folder

# Texts of each language that trigrams are learned from at most, chosen by a hash of the id.
TRAINING_TEXTS = 1_250
BUCKETS = 1 << 16
# Trigrams of one text lean on each other; together they weigh as this many at most.
INDEPENDENT = 50
# How likely markup and address are to name the page's own language.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
# Pages that the level above counts for.
PRIOR_PAGES = 5.0
# Country suffixes whose pages are mostly in one language.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "it": "it", "pt": "pt", "br": "pt",
            "nl": "nl", "pl": "pl", "se": "sv", "dk": "da", "fi": "fi", "uk": "en", "us": "en", "au": "en", "ie": "en"}

MARKUP = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;")


def trigrams(text: str) -> np.ndarray:
    """Buckets of the letter trigrams of ``text``, small letters, one mark between words."""
    codes = np.frombuffer(" ".join(re.findall(r"[^\W\d_]+", text.lower())).encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = (codes[:-2].astype(np.uint64) * 0x9E3779B1 + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


class TrigramModel:
    """Log likelihood of texts under each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.scores = np.log(smooth / smooth.sum(axis=1, keepdims=True)) if len(languages) else counts

    def evidence(self, pages: list[str]) -> pd.DataFrame:
        rows = []
        for html in pages:
            grams = trigrams(MARKUP.sub(" ", html))
            weight = min(1.0, INDEPENDENT / max(1, len(grams)))
            rows.append(self.scores[:, grams].sum(axis=1) * weight)
        return pd.DataFrame({"text": rows})


def learn_trigrams(docs: DataFrame, most: int = TRAINING_TEXTS) -> TrigramModel:
    """Trigram counts from ``docs`` (``doc_id``, ``text``, ``lang``) in all their languages.

    About ``most`` texts of each language are used; of a rarer one all.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = known.groupBy("lang").count().collect()
    languages = sorted(row["lang"] for row in sizes)
    shares = docs.sparkSession.createDataFrame([(lang, min(1.0, most / n)) for lang, n in sizes], "lang string, share double")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    picked = known.join(F.broadcast(shares), "lang").where(drawn).select("lang", "text")

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                sums = np.bincount(np.concatenate([trigrams(t) for t in texts]), minlength=BUCKETS)
                used = np.flatnonzero(sums)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": sums[used]})

    counts = np.zeros((len(languages), BUCKETS))
    grouped = picked.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = grouped.toPandas()  # at most languages x buckets rows
    places = {lang: i for i, lang in enumerate(languages)}
    counts[found["lang"].map(places).astype(int), found["bucket"]] = found["n"]
    return TrigramModel(languages, counts)


def _named(name: Column, languages: list[str], right: float) -> list[Column]:
    """Log likelihood of a named language under each; 0 if none of ``languages`` is named."""
    wrong = (1 - right) / max(1, len(languages) - 1)
    known = F.coalesce(name.isin(languages), F.lit(False))
    return [F.when(~known, 0.0).when(name == x, math.log(right)).otherwise(math.log(max(wrong, 1e-9))) for x in languages]


def _shares(logs: np.ndarray) -> np.ndarray:
    """Probabilities from rows of log values."""
    parts = np.exp(logs - logs.max(axis=1, keepdims=True))
    return parts / parts.sum(axis=1, keepdims=True)


def identify_languages(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """``page_id, host, lang, probability`` for every row of ``pages`` (``page_id, url, html``).

    A null or empty page has no text evidence and declares nothing; a null or malformed
    address has a null host, and all such pages share one prior. With no evidence at all
    the prior decides. Ties go to the first language by name; without any learned language
    ``lang`` is null. Repeated rows each count and each give a row.
    """
    names = model.languages
    if not names:
        return pages.select("page_id", *(F.lit(None).cast(t).alias(c) for c, t in (("host", "string"), ("lang", "string"), ("probability", "double"))))
    shared = pages.sparkSession.sparkContext.broadcast(model)
    text = over_slices(lambda part: shared.value.evidence(part), "text array<double>", F.col("html"))["text"]
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    folder = run_folder(pages.sparkSession, "page-evidence")
    seen = pages.select(
        "page_id", F.when(host != "", host).alias("host"), F.when(declared != "", declared).alias("declared"), text.alias("text")
    )
    suffix = F.create_map(*(F.lit(x) for pair in SUFFIXES.items() for x in pair))[F.substring_index("host", ".", -1)]
    markup, address = _named(F.col("declared"), names, DECLARED_RIGHT), _named(suffix, names, SUFFIX_RIGHT)
    seen = seen.select(
        "page_id", "host", F.substring_index("host", ".", -2).alias("domain"),
        F.array(*(F.col("text")[i] + markup[i] + address[i] for i in range(len(names)))).alias("e"),
    )
    own = F.pandas_udf(lambda e: pd.Series(list(_shares(np.stack(e)))) if len(e) else e, "array<double>")
    seen.withColumn("p", own("e")).write.parquet(folder)
    seen = pages.sparkSession.read.parquet(folder)

    def sums(key: str) -> DataFrame:
        total = F.array(*(F.sum(F.col("p")[i]) for i in range(len(names)))).alias(f"{key}_p")
        return seen.groupBy(F.col(key).alias(f"{key}_key")).agg(total, F.count(F.lit(1)).alias(f"{key}_n"))

    everything = seen.agg(*(F.sum(F.col("p")[i]) for i in range(len(names))), F.count(F.lit(1))).first()
    all_pages = (np.array([x or 0.0 for x in everything[:-1]]) + 1.0) / (everything[-1] + len(names))
    hosts = sums("host").withColumn("above", F.substring_index("host_key", ".", -2))
    levels = hosts.join(sums("domain"), F.col("above").eqNullSafe(F.col("domain_key")))
    joined = seen.join(levels, F.col("host").eqNullSafe(F.col("host_key")))

    def decide(e: pd.Series, p: pd.Series, host_p: pd.Series, host_n: pd.Series, domain_p: pd.Series, domain_n: pd.Series) -> pd.DataFrame:
        if not len(e):
            return pd.DataFrame({"lang": [], "probability": []})
        own, others = np.stack(p), [n.to_numpy(float)[:, None] - 1 + PRIOR_PAGES for n in (domain_n, host_n)]
        domain = (np.stack(domain_p) - own + PRIOR_PAGES * all_pages) / others[0]
        prior = (np.stack(host_p) - own + PRIOR_PAGES * domain) / others[1]
        final = _shares(np.stack(e) + np.log(np.maximum(prior, 1e-9)))
        return pd.DataFrame({"lang": [names[i] for i in final.argmax(axis=1)], "probability": final.max(axis=1)})

    best = F.pandas_udf(decide, "lang string, probability double")("e", "p", "host_p", "host_n", "domain_p", "domain_n")
    return joined.select("page_id", "host", best.alias("best")).select("page_id", "host", "best.lang", "best.probability")
