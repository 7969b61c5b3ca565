"""Learned operators: held-out accuracy, exact recursions and odd rows."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrolake.llm import language, likelihood, toxicity
from tests.llm import rows


def test_toxic_words_are_learned(spark):
    draw = random.Random(4)
    texts = [(i, rows.prose(i) + (" " + draw.choice(["grumblefoot", "grumblehead", "mudbrain"]) if i % 5 == 0 else ""),
              "en", "s", 1) for i in range(600)]  # the insults are made up
    docs = spark.createDataFrame(texts, rows.SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    machine = toxicity.learn(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(machine)("text")).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600))
    unseen = spark.createDataFrame([("a grumblenose",), (None,), ("",)], "text string")
    new, null, empty = [r[0] for r in unseen.select(toxicity.toxicity(machine)("text")).collect()]
    assert new > 0.7 > null == empty
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns


def test_pair_of_terms_weighs_more_than_its_parts():
    x = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 50, np.float32)
    machine = toxicity.fit_machine(np.arange(2), x, x.prod(1))
    alone = machine.log_odds([0]) + machine.log_odds([1]) - machine.bias
    assert machine.log_odds([0, 1]) > max(alone, 0) + 1


def test_toxicity_without_labels(spark):
    machine = toxicity.learn(rows.documents(spark), spark.createDataFrame([], "doc_id long, toxic int"))
    assert rows.documents(spark).select(toxicity.toxicity(machine)("text").alias("s")).distinct().count() == 1


def test_spans_of_mixed_text(spark):
    docs = spark.createDataFrame([(i, rows.prose(i, 60, rows.GERMAN if i % 2 else rows.ENGLISH), "de" if i % 2 else "en", "s", 1)
                                  for i in range(80)], rows.SCHEMA)
    model = language.learn(docs)
    english, german = rows.prose(200, 40), rows.prose(201, 90, rows.GERMAN)
    odd = spark.createDataFrame([(1, f"{english} {german}"), (2, None), (3, "12 ... 7"), (4, rows.prose(9, 9000))], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.label_languages(odd, model).collect()}
    assert found[1]["lang_pred"] == "de" and [s["lang"] for s in found[1]["spans"]] == ["en", "de"]
    assert abs(found[1]["spans"][1]["start"] - len(english) - 1) < 12
    assert found[2]["lang_pred"] == found[3]["lang_pred"] == "und" and found[4]["score"] == 1
    nothing = language.learn(rows.none(spark))
    assert {r["lang_pred"] for r in language.label_languages(odd, nothing).collect()} == {"und"}


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(0)
    model = likelihood.HiddenMarkovModel.from_counts(draw.random(2), draw.random((2, 2)), draw.random((5, 2)))
    texts = [np.array([0, 3, 1, 4]), np.array([4]), np.array([2, 4])]
    for text, got in zip(texts, model.log10_likelihoods(texts)):
        total = sum(model.first[p[0]] * np.prod([model.next[a, b] for a, b in zip(p, p[1:])]) * np.prod(
            [model.emit[c, s] for c, s in zip(text, p)]) for p in product(range(2), repeat=len(text)))
        assert got == pytest.approx(np.log10(total), abs=1e-5)


def test_base_score_counts_words(spark):
    docs = rows.documents(spark).select("doc_id", "text", (F.coalesce("doc_id", F.lit(0)) % 3 != 0).alias("training"))
    table = docs.collect()
    counts: dict[bytes, int] = {}
    for r in table:
        for word in [*likelihood.words_of(r["text"]), b"\n"] if r["training"] else []:
            counts[word] = counts.get(word, 0) + 1
    n, v = sum(counts.values()), len(counts)
    want = sorted((r["doc_id"] or -1, sum(np.log10((counts.get(w, 0) + 1) / (n + v + 1))
                                         for w in [*likelihood.words_of(r["text"]), b"\n"])) for r in table)
    found = likelihood.text_likelihoods(docs).collect()
    got = sorted((r["doc_id"] or -1, r["base_score"]) for r in found)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [g[1] for g in got] == pytest.approx([w[1] for w in want])
    assert {r["train_tokens"] for r in found} == {n} and all(r["score"] < 0 for r in found)
    assert likelihood.text_likelihoods(docs.limit(0)).count() == 0


def plain_labels(score):
    """The best labels by the textbook recursion, one word after another."""
    best, back = score[0].astype(float), []
    for row in score[1:]:
        change = best[:, None] - language.SWITCH * (1 - np.eye(len(best)))
        back.append(change.argmax(0))
        best = change.max(0) + row
    labels = [int(best.argmax())]
    for step in reversed(back):
        labels.append(int(step[labels[-1]]))
    return labels[::-1]


def test_long_texts_are_labelled_as_a_whole():
    model = language.LanguageModel(["a", "b", "c"], np.zeros((1, 3)), np.ones((1, 3), bool))
    sizes = [3 * language.SECTION + 1, 5, 1, language.SECTION, language.SECTION + 1]
    draw = np.random.default_rng(5)
    texts = [draw.normal(size=(n, 3)) + 2 * np.eye(3)[np.arange(n) // 700 % 3] for n in sizes]
    texts[4][:] = [2, 0, 0]
    texts[4][-1] = [0, 5, 0]  # one word is no reason to change the language
    found = model._viterbi(np.concatenate(texts), np.repeat(np.arange(len(sizes)), sizes))
    assert found.tolist() == [label for text in texts for label in plain_labels(text)]
    assert set(found[-sizes[4]:]) == {0}


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 40)
    docs = spark.createDataFrame([(i, "the cat and the dog", "en", "s", 1) for i in range(2000)]
                                 + [(3000 + i, "der Hund und die Katze", "de", "s", 1) for i in range(3)], rows.SCHEMA)
    assert language.learn(docs).languages == ["de", "en"]
