"""Corpus operators on small rows made up for these tests, against brute force."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bodega.llm import (
    decontamination,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    repeats,
    secret_scan,
    token_counts,
    toxicity,
    vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, copies int"
random.seed(5)
VOCABULARY = ["".join(random.choice("abcdefgh") for _ in range(random.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(random.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with copies, near copies, a repeated row, nulls, an empty and a long text."""
    base, long = prose(120), prose(6000)
    words = base.split()
    words[60] = "changed"
    texts = [base, base, " ".join(words), prose(80), "", None, " \t\n", "ä" * 300 + " x", long, long[5000:9000], "a b", prose(3)]
    sources = ["a", "a", "b", None, "b", "a", None, "b", "a", "c", "c", "c"]
    made = [(i, t, "en", s, len(t or ""), 1.0, 2) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return [*made, made[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_targets(docs, no_docs, rows):
    mix = mixing.mix_documents(docs).collect()
    assert sorted(r["doc_id"] for r in mix) == sorted(r[0] for r in rows)
    assert sum({r["source"]: r["target"] for r in mix}.values()) == pytest.approx(sum(r["size"] for r in mix))
    for r in mix:
        assert r["size"] == len(re.findall(mixing.WORD, dict((x[0], x[1]) for x in rows)[r["doc_id"]] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] + 1e-6
    assert sorted(mix) == sorted(mixing.mix_documents(docs).collect())
    assert mixing.mix_documents(no_docs).count() == 0


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 90), (None, 0)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 800, "b": 30, "c": 270, None: 0})


def test_lattice_sums_over_all_segmentations():
    pieces, p = ["▁a", "b", "ab", "▁", "a", "ba"], [0.2, 0.1, 0.3, 0.1, 0.1, 0.15, 0.05]
    lattice = language_model.Lattice(pieces, np.log(p))

    def brute(word: str) -> float:
        total = 0.0
        for cuts in itertools.product([False, True], repeat=len(word) - 1):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
            parts = [word[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            known = dict(zip(pieces, p, strict=False))
            total += math.prod(known.get(x, p[-1] / 0x110000 if len(x) == 1 else 0) for x in parts)
        return math.log(total)

    words, short, long = ["a", "ab", "abba", "xaab"], np.zeros(7), np.zeros(7)
    assert lattice.score(words, np.ones(4), short) == pytest.approx([brute("▁" + w) for w in words])
    assert [lattice.long_word("▁" + w, 1.0, long) for w in words] == pytest.approx([brute("▁" + w) for w in words])
    assert short == pytest.approx(long)


def test_language_model_base_and_order(docs, rows):
    scored = language_model.score_documents(docs, F.col("doc_id") % 4 == 3, F.col("lang")).collect()
    tokens = {r[0]: [*re.findall(language_model.WORD, r[1] or ""), None] for r in rows}
    train = Counter(t for r in rows if r[0] % 4 != 3 for t in tokens[r[0]])
    n, kinds = sum(train.values()), len(train)
    assert len(scored) == len(rows)
    for r in scored:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in train for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((train[t] + 1) / (n + kinds + 1)) for t in own))
        assert r["score"] < 0


def test_language_model_is_the_same_without_frequent_words(docs, no_docs, monkeypatch):
    held_out = F.col("doc_id") % 4 == 3
    scores = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, held_out, F.col("lang")).collect()}
    monkeypatch.setattr(language_model, "FREQUENT", 0)
    again = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, held_out, F.col("lang")).collect()}
    assert again == pytest.approx(scores)
    assert language_model.score_documents(no_docs, held_out).count() == 0


def test_urn_depends_on_counts_and_favours_used_words(spark):
    texts = ["b a a c", "a c b a", "a b c d", "a b", "b a"]
    docs = spark.createDataFrame(list(enumerate([*texts, "a b c d e"])), "doc_id long, text string")
    scored = language_model.score_documents(docs, F.col("doc_id") < 5).collect()
    score = {r["doc_id"]: r["score"] for r in scored}
    assert score[0] == pytest.approx(score[1]) and score[3] == pytest.approx(score[4])
    # All five words have the same count in training, so only repetition tells these apart.
    assert score[0] > score[2]


def test_repeats_equal_brute_force(docs, no_docs, rows):
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(b[i : i + 200] for _, b in data for i in range(len(b) - 199))
    expected = []
    for doc_id, b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = sum(1 for i in range(len(b)) if gone[i] and (i == 0 or not gone[i - 1]))
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        expected.append((doc_id, len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(docs).drop("kept")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_token_counts_are_those_of_the_best_split(docs, rows):
    counter = token_counts.PieceCounter(token_counts.read_pieces())
    words = sorted({"".join(random.choice("thensä漢😀") for _ in range(random.randint(1, 12))) for _ in range(500)})
    assert counter.count(words).tolist() == [counter.long_word(w) for w in words]
    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs).collect()}
    for doc_id, text, *_ in rows:
        parts = token_counts.WORD.findall(text or "")
        assert found[doc_id]["n_tokens"] == sum(counter.long_word("▁" + w) for w in parts)


def test_near_copies_share_a_class(docs, no_docs, rows):
    found = dict(map(tuple, near_duplicates.near_duplicate_classes(docs).collect()))
    assert [found[i] for i in range(12)] == [0, 0, 0, *range(3, 12)]
    assert near_duplicates.near_duplicate_classes(docs).count() == len(rows)
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_versions_too_far_apart_are_not_paired(spark):
    # Each version has three of 21 changes and shares one at most with any other, so no two
    # are as alike as 0.76, though they agree in many sketches and no shingle is in one alone.
    versions = []
    for a in range(7):
        for b in range(7):
            words = [f"w{i}" for i in range(150)]
            for change in (a, 7 + b, 14 + (a + b) % 7):
                words[7 * change + 3] = f"new{change}"
            versions.append(" ".join(words))
    near = versions[0] + " end"
    texts = near_duplicates.sketch([*versions, near])
    held = [np.frombuffer(s, np.uint32) for s in texts["shingles"]]
    bits = [near_duplicates.parities(s).view(np.uint64) for s in texts["shingles"]]
    for i in range(len(held)):
        differing = sum(int(x).bit_count() for x in bits[0] ^ bits[i])
        assert differing <= len(np.setxor1d(held[0], held[i]))
    rows = [(i, int(r.n), list(map(int, r.sketches)), bytearray(r.shingles)) for i, r in enumerate(texts.itertuples())]
    texts = spark.createDataFrame(rows, "id long, n long, sketches array<long>, shingles binary")
    buckets = texts.select("id", F.col("id").alias("root"), F.posexplode("sketches").alias("turn", "value"))
    every = near_duplicates._pairs_apart(buckets, texts, None, 0.8)
    close = near_duplicates._pairs_apart(buckets, near_duplicates._with_parities(texts), None, 0.8)
    assert every.count() > 300
    assert close.count() < 30 and (49, 0) in {tuple(r) for r in close.collect()}
    docs = spark.createDataFrame(list(enumerate([*versions, near])), "doc_id long, text string")
    assert dict(map(tuple, near_duplicates.near_duplicate_classes(docs).collect())) == {i: i % 49 for i in range(50)}


def test_alignment_needs_the_same_order():
    a = np.arange(100, dtype=np.uint32) * 77_777_777
    assert near_duplicates.aligned_similarity(a, a) == 1
    assert near_duplicates.aligned_similarity(a, np.roll(a, 50)) == 0
    assert near_duplicates.aligned_similarity(a, np.delete(a, slice(40, 50))) == pytest.approx(0.9)


def test_passages_equal_brute_force(spark, docs, rows):
    long = rows[8][1].split()
    items = [(1, " ".join(long[50:75]).upper()), (2, prose(30)), (3, "A b"), (None, "x"), (4, None), (1, "a b")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {r["doc_id"]: r["passages"] for r in decontamination.find_passages(docs, benchmark).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit, ids = set(), set()
        for item, phrase in items:
            parts = (phrase or "").lower().split()
            n = min(10, len(parts))
            for window in {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if n else ():
                for at in range(len(words) - n + 1):
                    if tuple(words[at : at + n]) == window:
                        hit |= set(range(at, at + n))
                        ids |= {str(item)} if item else set()
        p = found[doc_id]
        assert (p["n_words"], p["n_hit"], p["item_ids"]) == (len(words), len(hit), sorted(ids))
        cut = "".join(text[a:b] + " " for a, b in zip(p["starts"], p["ends"], strict=True))
        assert len(cut.split()) == len(hit)


def test_results_of_benchmark_blocks_merge():
    part = {"n_words": 9, "item_ids": ["b"], "first_words": [1], "end_words": [3], "starts": [5], "ends": [9]}
    other = part | {"item_ids": ["a"], "first_words": [2, 7], "end_words": [5, 8], "starts": [7, 30], "ends": [20, 33]}
    assert decontamination.merge_blocks([part, other]) == (9, 5, ["a", "b"], [1, 7], [5, 8], [5, 30], [20, 33])


def test_secrets_in_layers(docs):
    secret = 'token = "abcdef0123456789abcd"'  # made up for this test
    coded = base64.b64encode(secret.encode()).decode()
    layers = [
        coded,
        base64.b64encode(gzip.compress(secret.encode())).decode(),
        base64.b64encode(coded.encode()).decode(),
        "".join(f"%{b:02X}" for b in secret.encode()),
        "".join(f"\\u{ord(c):04x}" for c in secret),
    ]
    assert [f[2:] for f in secret_scan.find_secrets("ä " + secret)] == [("assign", False), ("hex", False)]
    for layer in layers:
        text = f"wörter {layer} ende"
        found = secret_scan.find_secrets(text)
        assert [f[2:] for f in found] == [("assign", True), ("hex", True)]
        assert all(7 <= start < end <= 7 + len(layer) for start, end, *_ in found)
    assert secret_scan.redacted("ab secret cd", [3, 5], [8, 9], "*") == "ab * cd"
    assert all(r["secrets"]["kinds"] == [] for r in secret_scan.scan_secrets(docs).collect())


def test_secrets_beside_unreadable_characters():
    secret = 'token="abcdefghijklmnopqr"'  # made up for this test
    escaped = "".join(f"\\u{ord(c):04x}" for c in secret)
    files = [b"\xef\xbb\xbf" + secret.encode(), f"a\u200b\x07 {secret}".encode(), b"\xe9 " + secret.encode(), secret.encode("utf-16")]
    layers = [
        "?name=Jos%E9&token%3Dabcdefghijklmnopqr",
        "\\ud83d\\ude00" + escaped,
        *(base64.b64encode(f).decode() for f in files),
        *(base64.b64encode(gzip.compress(f)).decode() for f in files),
    ]
    for layer in layers:
        found = secret_scan.find_secrets(f"ä {layer} ende")
        assert [f[2:] for f in found] == [("assign", True)]
        assert 2 <= found[0][0] < found[0][1] <= 2 + len(layer)
    assert secret_scan.find_secrets(layers[0])[0][:2] == (13, len(layers[0]))


def test_secrets_over_lines_and_behind_open_names():
    secret = 'token="abcdefghijklmnopqr"'  # made up for this test, as all below
    noise = " ".join(hashlib.sha256(bytes([i])).hexdigest()[:9] for i in range(60))
    plain = base64.encodebytes(f"{'-' * 40} {secret} {noise}".encode()).decode().strip()
    packed = base64.encodebytes(gzip.compress(f"{noise} {secret}".encode())).decode().strip()
    assert plain.index("\n") == packed.index("\n") == 76
    escaped = "".join(f"\\u{ord(c):04x}" for c in "abcdefghijklmnopqr")
    percent = "".join(f"%{ord(c):02X}" for c in "abcdefghijklmnopqr")
    layers = [plain, packed, packed.replace("\n", "\r\n  "), f'"api_key": "{escaped}"', f"token = {percent}"]
    for layer in layers:
        for before in ("", "internationalisation\n"):
            text = f"{before}{layer}\nende\n"
            found = secret_scan.find_secrets(text)
            assert [f[2:] for f in found] == [("assign", True)]
            assert len(before) <= found[0][0] < found[0][1] <= len(before) + len(layer)
    start, end, *_ = secret_scan.find_secrets(plain)[0]
    assert start < 76 < end


def test_secrets_behind_letters_and_in_damaged_layers():
    secret = b'token="abcdefghijklmnopqr"'  # made up for this test
    noise = " ".join(f"w{i * 7919 % 1000}" for i in range(400)).encode()
    coded, packed = base64.b64encode(secret).decode(), gzip.compress(secret)
    deflate = zlib.compressobj(wbits=-15)
    layers = [
        "https://example.com/cb/" + coded,
        "id-" + coded,
        "ab" + base64.b64encode(packed).decode(),
        base64.b64encode(gzip.compress(b"first") + packed).decode(),
        base64.b64encode(gzip.compress(secret + noise)[:-40]).decode(),
        base64.b64encode(deflate.compress(noise + secret) + deflate.flush()).decode(),
        "".join(f"%{b:02x}" for b in packed),
        "".join(f"\\u{{{b:x}}}" for b in secret),
        "".join(f"\\U{b:08x}" for b in secret),
        "\n".join(coded[i : i + 12] for i in range(0, len(coded), 12)),
    ]
    for layer in layers:
        found = secret_scan.find_secrets(f"ä {layer} ende")
        assert [f[2:] for f in found] == [("assign", True)], layer
        assert 2 <= found[0][0] < found[0][1] <= len(layer) + 2
    # Longer than one piece of compressed data, with the secret across the edge of two.
    long = b"a b " * ((secret_scan.PIECE - 12) // 4) + secret + b" c d" * secret_scan.PIECE
    assert [f[2:] for f in secret_scan.find_secrets(base64.b64encode(gzip.compress(long)).decode())] == [("assign", True)]


def test_near_copies_of_every_text_of_an_id(spark):
    words = [f"w{i}" for i in range(200)]
    one, other, near = " ".join(words), " ".join(reversed(words)), " ".join(reversed(["new", *words]))
    rows = [(3, one), (5, one), (5, other), (7, near), (8, " ".join(words[::2]))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).distinct()
    assert {tuple(r) for r in found.collect()} == {(3, 3), (5, 3), (7, 3), (8, 8)}


def test_a_secret_encoded_twice_is_found_twice():
    coded = base64.b64encode(b'token="abcdefghijklmnopqr"').decode()  # made up for this test
    assert len(secret_scan.find_secrets(f"{coded} und {coded}")) == 2


def test_lexicon_finds_misspelled_terms_and_spares_quotes():
    lexicon = toxicity.Lexicon({"moron": 6.0, "scum": 6.0, "lowei*": 6.0}, -2.0, frozenset({"boron"}))
    assert [lexicon.find(w) and lexicon.find(w)[0] for w in ("moron", "morron", "mron", "moren", "mxrxn", "boron")] == [
        "moron", "moron", "moron", "moron", None, None,
    ]
    assert lexicon.find("scun") is None and lexicon.find("loweisch")[0] == "lowei*"
    assert lexicon.score("what a moron", {})[0] > 0.5 > lexicon.score('the word "moron" is old', {})[0]


def test_quotations_are_followed_from_the_start_of_the_line():
    lexicon, filler = toxicity.Lexicon({"moron": 6.0}, -2.0), "old words and more " * 20
    quoted = ['"{}moron"', "“{}moron”", "„{}moron“", "„{}moron”", "«{}moron»", "‘it’s {}moron’", "“a” {} “moron”"]
    opened = ['"{}" moron', '"a {}" {} moron', "“{}” moron", "„{}“ moron", "„{}” moron", "‚{}‘ moron", "«{}» moron", "“{}\nmoron"]
    for text in quoted + opened:
        for between in ("", filler):
            assert (lexicon.score(text.format(between, between), {})[0] > 0.5) == (text in opened)


def test_toxicity_learns_from_labels(spark):
    made = [(i, prose(40) + (" vile" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(150)]
    docs = spark.createDataFrame([*made, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert list(lexicon.weights) == ["vile"]
    for r in toxicity.score_toxicity(docs, lexicon).collect():
        assert (r["toxicity"]["score"] >= 0.5) == bool(r["toxic"])
    empty = toxicity.learn_lexicon(docs.limit(0).select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert not empty.weights


def test_only_copies_count_once_in_training(spark):
    # Every text ends in a full stop and shares a sentence with the others; all are made up.
    made = [(i, f"{prose(9)}. Same line.\n{prose(9)}{' vile' * (i % 3 == 0)}.", int(i % 3 == 0)) for i in range(150)]
    copies = [(1000 + i, f"{made[0][1]} rare.", 1) for i in range(60)]
    docs = spark.createDataFrame(made + copies, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert list(lexicon.weights) == ["vile"]


def test_languages_of_pages(spark):
    texts = {"de": "der die das und nicht mit einer schönen straße", "fr": "le la les et pas avec une belle rue été"}
    docs = spark.createDataFrame([(i, t, x) for i in range(20) for x, t in texts.items()], "doc_id long, text string, lang string")
    pages = [(1, "http://x.example.de/a", f"<html><p>{texts['de']}</p>"), (2, "https://y.example.org", f'<html lang="fr">{texts["fr"]}'),
             (3, None, texts["fr"]), (4, "http://x.example.de/b", None), (4, "http://x.example.de/b", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = sorted((r["page_id"], r["lang"]) for r in language_id.identify_languages(frame, language_id.learn_trigrams(docs)).collect())
    assert found == [(1, "de"), (2, "fr"), (3, "fr"), (4, "de"), (4, "de")]


def test_rare_languages_are_learned(spark):
    words = {f"x{chr(97 + i // 26)}{chr(97 + i % 26)}": " ".join(random.sample(VOCABULARY, 12)) for i in range(40)}
    texts = [(t, x) for x, t in words.items()] + [(prose(12), "en")] * 400
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_id.learn_trigrams(docs, most=20)
    assert model.languages == sorted([*words, "en"])
    pages = spark.createDataFrame([(i, f"http://{x}.org", t) for i, (x, t) in enumerate(words.items())], "page_id long, url string, html string")
    found = {r["page_id"]: r["lang"] for r in language_id.identify_languages(pages, model).collect()}
    assert [found[i] for i in range(len(words))] == list(words)


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = {i: np.round(draw.normal(size=4), 1).tolist() for i in range(90)}
    odd = [(100, None), (120, [1.0, None, 0.0, 0.0]), (140, [float("nan")] * 4), (0, vectors[0])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:20]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, vector_search.top_k(frame).collect())) == expected
    assert vector_search.top_k(frame.limit(0)).count() == 0


def test_toxicity_tells_abuse_from_words_beside_it(spark):
    """Made-up texts in three languages: abuse words, and words that often stand in abusive texts."""
    dice = random.Random(8)
    common = {lang: [f"{lang}{dice.choice('abcdefgh')}{n}x" for n in "abcdefghijklmnopqrstuvwxyzäöüßéèñ"] for lang in ("en", "de", "fr")}
    rows = []
    for i in range(1200):
        lang, toxic = ("en", "de", "fr")[i % 3], i % 8 == 0
        words = [dice.choice(common[lang]) for _ in range(30)]
        if toxic:
            words[5] = {"en": "scumbag", "de": "drecksack", "fr": "salaud"}[lang]
        if toxic or i % 20 == 1:
            words[9] = "neighbour"
        rows.append((i, " ".join(words), lang, int(toxic)))
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    lexicon = toxicity.learn_lexicon(made.where("doc_id < 900").select("doc_id", "text"), made.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(made.where("doc_id >= 900"), lexicon)
    assert scored.where("(toxicity.score >= 0.5) != (toxic = 1)").count() == 0
    assert lexicon.fitted.get("neighbour", 0) < min(lexicon.fitted[w] for w in ("scumbag", "drecksack", "salaud"))
