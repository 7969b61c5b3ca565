"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from agrolake.llm import collocations
from tests.llm import rows


def expected(docs, least, top):
    counts, words = Counter(), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            tokens = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(tokens)
            counts.update((lang, tuple(tokens[i:i + n])) for n in range(1, 6) for i in range(len(tokens) - n + 1))
    found = {}
    often = {p: a for p, a in counts.items() if a >= least}
    hidden = {(lang, words_[i:j]) for (lang, words_), a in often.items() for i in range(len(words_))
              for j in range(i + 2, len(words_) + 1) if j - i < len(words_) and often[lang, words_[i:j]] == a}
    for (lang, phrase), a in often.items():
        if len(phrase) > 1 and (lang, phrase) not in hidden:
            cuts = [(1000 * a * words[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k,
                     counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {(lang, i + 1, text.decode(), -a, left, right, words[lang], -score) for lang, them in found.items()
            for i, (score, a, text, left, right) in enumerate(sorted(them)[:top])}


# Texts are made up for the tests: sentences over few words, with odd marks between them.
def _texts(n):
    pick = random.Random(4)
    words = "the The of new york city é\x1c ß state law-book x y z".split(" ")
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "!\n", "\x0b", " ;"]
    return [(pick.choice(["en", "en", "de", None]), "".join(pick.choice(words) + pick.choice(marks)
                                                            for _ in range(pick.randrange(60)))) for _ in range(n)]


@pytest.mark.parametrize("stretch,phrases,top", [(1 << 23, 1 << 19, 2000), (200, 40, 7)])
def test_collocations_match_a_plain_count(spark, monkeypatch, stretch, phrases, top):
    monkeypatch.setattr(collocations, "STRETCH", stretch)
    monkeypatch.setattr(collocations, "TRIE_PHRASES", phrases)
    texts = _texts(400) + [("en", None), ("en", ""), ("fr", " . , "), ("fr", "new york " * 300)]
    docs = spark.createDataFrame([(i, text, lang, "x", 7) for i, (lang, text) in enumerate(texts)],
                                 "doc_id long, text string, lang string, n string, number long")
    found = collocations.collocations(docs, least=12, top=top)
    assert {tuple(r) for r in found.collect()} == expected(texts, 12, top)


def test_a_hash_shared_by_two_words_changes_the_seed(spark, monkeypatch):
    real = collocations.xxh64_intdigest
    monkeypatch.setattr(collocations, "xxh64_intdigest", lambda data, seed: real(data, seed) if seed else 5)
    texts = [("en", "one two. one two three")] * 20
    docs = spark.createDataFrame(texts, "lang string, text string")
    assert {tuple(r) for r in collocations.collocations(docs, 10, 9).collect()} == expected(texts, 10, 9)


def _recorded_proposals(monkeypatch):
    found, real = [], collocations.proposals

    def proposals(*given):
        found.append(real(*given))
        return found[-1]
    monkeypatch.setattr(collocations, "proposals", proposals)
    return found


def test_one_stretch_spells_out_a_phrase_that_many_have(spark, monkeypatch):
    monkeypatch.setattr(collocations, "STRETCH", 200)
    found = _recorded_proposals(monkeypatch)
    texts = [("en", f"new york city {'so it goes ' * 20}number{i}") for i in range(200)]
    docs = spark.createDataFrame(texts, "lang string, text string")
    assert {tuple(r) for r in collocations.collocations(docs, 100, 50).collect()} == expected(texts, 100, 50)
    assert len(found) == 1
    assert found[0].count() < 1.2 * found[0].distinct().count()


def test_phrases_that_their_stretch_lacks_are_found_elsewhere(spark, monkeypatch):
    monkeypatch.setattr(collocations, "STRETCH", 200)
    found = _recorded_proposals(monkeypatch)
    real = collocations.frequent_buckets
    # No stretch owns what it should, as if other phrases had taken the place of all frequent ones.
    monkeypatch.setattr(collocations, "frequent_buckets", lambda *given: real(*given).selectExpr(
        "bucket", "n", "(owner + 12345) % 1000000 as owner"))
    texts = _texts(200)
    docs = spark.createDataFrame(texts, "lang string, text string")
    assert {tuple(r) for r in collocations.collocations(docs, 12, 2000).collect()} == expected(texts, 12, 2000)
    assert len(found) == 2


def test_stretches_reach_the_workers_one_by_one(spark, monkeypatch):
    real = collocations._arrays

    def few(batch):
        found = list(real(batch))
        assert len(found) <= 2, f"{len(found)} stretches in memory at once"
        return found
    monkeypatch.setattr(collocations, "STRETCH", 2000)
    monkeypatch.setattr(collocations, "_arrays", few)
    texts = [("en", " ".join(f"new york w{i * n}" for n in range(150))) for i in range(1, 60)]
    docs = spark.createDataFrame(texts, "lang string, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        assert {tuple(r) for r in collocations.collocations(docs, 100, 50).collect()} == expected(texts, 100, 50)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_task_hands_on_repeated_words_once():
    words = pa.record_batch({"lang": ["en", "en", "de"], "word": ["new", "york", "new"], "number": [1, 2, 2]})
    found = [r for b in collocations._distinct([words, words, words[:1]]) for r in b.to_pylist()]
    assert found == words.to_pylist()


def test_no_rows_without_words(spark):
    assert collocations.collocations(rows.none(spark)).count() == 0


def test_trie_counts_every_phrase():
    pick = np.random.default_rng(3)
    text = pick.integers(1, 7, 3000)
    text[::50] = 0
    phrases = sorted({tuple(text[i:i + n].tolist()) for i in range(300) for n in range(1, 6)
                      if 0 not in text[i:i + n] and len(text[i:i + n]) == n})
    trie = collocations.Trie([list(p) for p in phrases])
    numbers, places = np.unique(text, return_inverse=True)
    plain = Counter(tuple(text[i:i + n].tolist()) for n in range(1, 6) for i in range(len(text) - n + 1))
    assert trie.count(places, numbers).tolist() == [plain[p] for p in phrases]
