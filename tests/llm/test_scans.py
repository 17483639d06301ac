"""Periodic runs, personal data and the filter audit, against brute force on rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bodega.llm import filter_audit, jobs, periodic_runs, personal_data

DOCS = "doc_id long, text string, lang string, periodic int, personal int"


def runs_by_brute_force(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            begin = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - begin >= max(24, 3 * period):
                found.setdefault((begin, at + period), period)
            at += 1
    return sorted((begin, end - begin, period) for (begin, end), period in found.items())


def test_runs_equal_brute_force():
    dice = random.Random(1)
    for _ in range(400):
        words: list[int] = []
        while len(words) < dice.randint(0, 160):
            part = [dice.randint(0, 2) for _ in range(dice.randint(1, 9))]
            words += (part * dice.randint(1, 9))[: dice.randint(1, 60)]
        found = periodic_runs.runs_of(np.array(words, np.int64))
        assert list(zip(*(x.tolist() for x in found), strict=True)) == runs_by_brute_force(words)


def test_collapsed_documents_and_their_digests(spark):
    texts = ["x " + "a b c " * 9 + "y", " a\t" * 5000, "a b\nc " * 8 + "z " + "d e " * 30, None, "", " \n", "no run", "é  " * 24]
    docs = spark.createDataFrame([(i, t, "en", 1, 1) for i, t in enumerate([*texts, texts[0]])], DOCS)
    found = {tuple(r) for r in jobs.collapse_periodic_runs(docs.repartition(3)).collect()}
    expected = set()
    for i, text in enumerate([*texts, texts[0]]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_brute_force(words)
        dropped = {w for begin, length, period in runs for w in range(begin + period, begin + length)}
        top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        shown = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
        listed = "".join("{},{},{}\n".format(*r) for r in runs)
        kept = " ".join(w for n, w in enumerate(words) if n not in dropped)
        expected.add((i, len(runs), *shown, *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, kept))))
    assert found == expected


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn_sum(digits(t)) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
}


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn_sum(number: str) -> int:
    return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(number)))


def by_expression(text: str) -> dict[str, list]:
    return {k: [m.span() for m in re.finditer(e, text) if valid(m[0])] for k, (e, valid) in PLAIN.items()}


def test_plain_kinds_equal_their_expressions():
    # Made-up fragments of addresses and numbers, joined at random.
    parts = ["a", "b.c", "@", "x@y.com", ".", "1", "12", "255", "256", "1.2.3.4", "+", "+1 (555) 123-45", ")", "-", " ", "é", "_",
             "4465758382889437", "4465 7583 8288 9437", "%", "٣", "\n", "0001", "0" * 20, "https://", "u:p@h.de", " at ", "tel:"]
    dice = random.Random(3)
    for _ in range(20_000):
        text = "".join(dice.choice(parts) for _ in range(dice.randint(0, 14)))
        found = personal_data.find_personal_data(text)
        assert {k: found[k] for k in PLAIN} == by_expression(text), text
    assert personal_data.find_personal_data("0" * 5000 + "1.2.3.4")["ip"] == [(0, 5007)]  # more digits than int() reads


@pytest.mark.parametrize(
    ("text", "kind", "item"),
    [  # all made up
        ("write to john.doe (at) example (dot) com now", "masked_email", "john.doe (at) example (dot) com"),
        ("?to=x.y%40example.com&a", "masked_email", "x.y%40example.com"),
        ("ftp://bob:secret@files/x", "login", "bob:secret"),
        ("IBAN: DE89 3704 0044 0532 0130 00.", "iban", "DE89 3704 0044 0532 0130 00"),
        ("her SSN 123-45-6789, he said", "national_id", "123-45-6789"),
        ("Account no: 1234 5678 90", "account", "1234 5678 90"),
        ("<a href='tel:555-123-4567'>", "dialled", "555-123-4567"),
    ],
)
def test_cued_kinds(text, kind, item):
    found = personal_data.find_personal_data(text)
    assert {k: [text[a:b] for a, b in spans] for k, spans in found.items() if spans} == {kind: [item]}


@pytest.mark.parametrize("text", ["meet at example.com", "IBAN DE88 3704 0044 0532 0130 00", "SSN 000-45-6789", "account 12345", "http://h/x@y"])
def test_cues_without_a_valid_item(text):
    assert not any(personal_data.find_personal_data(text).values())


def test_personal_data_of_documents(spark, scratch):
    texts = ["é a@b.c 1.2.3.4", None, "", "+1 (555) 123-4567 +1 (555) 123-4567", "tel:555-123-4567 x@y.z", "é a@b.c 1.2.3.4"]
    spark.createDataFrame([(i % 5, t, "en", 1, 1) for i, t in enumerate(texts)], DOCS).write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.scan_personal_data(spark, scratch).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        plain = by_expression(text)
        joined = ",".join(f"{k}:{a}:{b}" for k, spans in plain.items() for a, b in spans)
        assert [row[f"n_{k}"] for k in PLAIN] == [len(s) for s in plain.values()]
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert row["spans"] == (joined if row["doc_id"] != 4 else f"{joined},dialled:4:16")
    assert jobs.scan_personal_data(spark, scratch).where("false").count() == 0


def failures(docs: list[tuple]) -> list[str]:
    """The filters that each document fails, by their definitions."""
    out = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, *_ in docs)
        fails = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text),
            copy,
        )
        out.append("".join(f for f, fail in zip("ABCDE", fails, strict=True) if fail))
    return out


def audit_by_brute_force(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    good, toxic = ({d for d, *marks in labels if marks[i] == 1} for i in (0, 1))
    counts: dict = defaultdict(Counter)
    removals: Counter = Counter()
    failed = failures(docs)
    for order in map("".join, itertools.permutations("ABCDE")):
        for (doc_id, _, lang, *_), fails in zip(docs, failed, strict=True):
            gone = False
            for step, own in enumerate(order, 1):
                c = counts[lang or "", order, step]
                removed = own in fails and not gone
                c["redundant"] += own in fails and gone
                c["unique"] += fails == own
                gone |= removed
                c["kept"] += not gone
                c["removed"] += removed
                c["good"] += removed and doc_id in good
                c["toxic"] += removed and doc_id in toxic
                removals[lang or "", own] += removed
    columns = ("kept", "removed", "redundant", "unique", "good", "toxic")
    return {(*key, *(c[n] for n in columns), removals[key[0], key[1][key[2] - 1]]) for key, c in counts.items()}


@pytest.fixture(scope="module")
def audited() -> tuple[list[tuple], list[tuple]]:
    """Documents with copies in falling order of id, nulls, repeated ids and rows."""
    long, dull, loud = " ".join(f"w{i}" for i in range(220)), "a b " * 150, " ".join(f"W{i} #" for i in range(240))
    texts = [long, dull, loud, "short", None, "", " \n", long + " |"]
    docs = [(90 - i, texts[i % 8], ["en", "de", None, ""][i % 4 if i % 3 else 0], 1, 1) for i in range(48)]
    docs += [(None, long, "en", 1, 1), (None, long, "en", 1, 1), docs[3], docs[3], (docs[0][0], "other", "en", 1, 1), (43, long, "de", 1, 1)]
    labels = [(d, d % 2, d % 3 // 2) for d in range(40, 91)] + [(50, 1, 1), (50, 0, 0), (None, 1, 1), (60, None, None)]
    return docs, labels


def test_audit_retracts_first_documents_over_batches(spark, scratch, audited):
    docs, labels = audited
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    def run() -> set[tuple]:
        stream = spark.readStream.schema(DOCS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/docs")
        counted = filter_audit.count_failures(stream, known, f"{scratch}/audit", pages=3)
        return set(map(tuple, filter_audit.every_order(counted).collect()))

    def add(some: list[tuple]) -> None:
        spark.createDataFrame(some, DOCS).coalesce(1).write.mode("append").parquet(f"{scratch}/docs")

    add(docs[:20])
    add(docs[20:35])
    assert run() == audit_by_brute_force(docs[:35], labels)
    add(docs[35:])  # a later run goes on from the state
    assert run() == audit_by_brute_force(docs, labels)
    assert run() == audit_by_brute_force(docs, labels)


def test_audit_in_one_batch_and_of_no_documents(spark, scratch, audited):
    docs, labels = audited
    spark.createDataFrame(docs, DOCS).repartition(4).write.parquet(f"{scratch}/a/documents.parquet")
    spark.createDataFrame(docs, DOCS).where(F.lit(False)).write.parquet(f"{scratch}/b/documents.parquet")
    for folder in "ab":
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/{folder}/labels.parquet")
    assert set(map(tuple, jobs.audit_filters(spark, f"{scratch}/a").collect())) == audit_by_brute_force(docs, labels)
    assert jobs.audit_filters(spark, f"{scratch}/b").count() == 0
