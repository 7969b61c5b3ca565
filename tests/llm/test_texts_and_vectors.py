"""Fingerprints, personal data, dialogues and nearest vectors against plain versions."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from agrolake.llm import chat, neighbours, personal_data, syncmers
from tests.llm import rows


def test_edited_text_takes_the_next_documents_start(spark):
    docs = rows.documents(spark, 300).dropDuplicates(["doc_id"])
    table = sorted(docs.collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"], reverse=True)
    texts = [r["text"] or "" for r in table]
    want = {}
    for r, text, following in zip(table, texts, texts[1:] + texts[:1]):
        cut = len(text) // 3
        want[r["doc_id"]] = hashlib.sha256((text[:len(text) - cut] + following[:cut]).encode()).hexdigest()
    found = syncmers.edited_fingerprints(docs).collect()
    assert {r["doc_id"]: r["edited_sha256"] for r in found} == want
    same = {r["fingerprint"] for r in found if r["doc_id"] in range(300, 305)}
    assert len(same) == 1 and all(0 <= r["near_edited"] <= 1 for r in found)
    assert syncmers.edited_fingerprints(rows.none(spark)).count() == 0


def test_syncmers_do_not_depend_on_what_stands_around(spark):
    passage = rows.prose(8, 50)
    frame = spark.createDataFrame([(passage,), (rows.prose(9) + " " + passage + " " + rows.prose(10),)], "text string")
    alone, inside = [set(r[0]) - {None} for r in frame.select(syncmers.syncmers(F.col("text"))).collect()]
    assert len(alone - inside) <= 3  # those that reach past the passage's end


def test_personal_data_spans(spark):
    # Addresses and numbers are made up for the test.
    text = "é write to a.b@mail.example.com or +1 (212) 555-0147, host 10.2.300.4 or 10.2.30.4, card 4111 1111 1111 1111."
    near = "cards 4111111111111111 4111111111111111 here"
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, near, 0)] + [
        (i, f"{'my card' if i % 2 else 'it is'} 4111111111111111, order {i}123456789012 done", 0) for i in range(10, 60)], "doc_id long, text string, spans int")
    found = {r["doc"]["doc_id"]: r for r in personal_data.find_spans(docs).collect()}
    certain = [text[s["start"]:s["end"]] for s in found[1]["certain"]]
    assert certain == ["a.b@mail.example.com", "+1 (212) 555-0147", "10.2.30.4", "4111 1111 1111 1111"]
    assert found[2]["spans"] == [] and found[3]["certain"] == [] and len(found[3]["spans"]) == 2
    assert personal_data.redact(docs).columns == ["doc_id", "text", "spans"]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[1] == "é write to [email] or [phone], host 10.2.300.4 or [ip], card [card]."
    assert clean[2] is None and clean[3] == "cards [card] [card] here"


def test_free_spellings_are_personal_data(spark):
    # Addresses and numbers are made up for the test.
    free = [("Reach us: (555) 123-4567 today 24 hours", "Reach us: [phone] today 24 hours"),
            ("the desk has 555-123-4567.", "the desk has [phone]."), ("(555.123.4567)", "([phone])"),
            ("so ana.b (at) example (dot) org. Then", "so [email]. Then"), ("bo[AT]mail.example.com, or", "[email], or"),
            ("order number 555-123-4567 left", None), ("rows 100 200 3000 400 500", None), ("code 7-555-123-4567-89", None),
            ("we met (at) noon. Then", None)]
    plain = [("call +1 (212) 555-0147 or a.b@mail.example.com", "call [phone] or [email]"), ("order 1234567890123456", None)]
    for texts in (free + plain, free, free[:1], free[3:4]):
        docs = spark.createDataFrame([(i, *texts[i % len(texts)]) for i in range(10 * len(texts))], "doc_id long, text string, want string")
        wrong = [r for r in personal_data.redact(docs.withColumn("want", F.coalesce("want", "text"))).collect() if r["text"] != r["want"]]
        assert wrong == []


def test_each_speaker_becomes_the_assistant(spark):
    # The dialogue is made up for the test.
    turns = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "Ana", "Hi"), (1, 2, "Bo", "Hello"), (1, 3, "Ana", "Bye"),
                                   (1, 3, "Ana", "Bye"), (2, None, None, None), (3, 0, "system", "x")],
                                  "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["speaker"]): r for r in chat.rotate_perspectives(turns).collect()}
    assert set(found) == {(1, "Ana"), (1, "Bo"), (2, "unknown")}
    for speaker, said in (("Ana", ["Hi", "Bye"]), ("Bo", ["Hello"])):
        row = found[1, speaker]
        assert [row["text"][s["start"]:s["end"]] for s in row["mask"]] == [f"{t}<|end|>" for t in said]
    assert found[1, "Bo"]["text"].startswith("<|system|>\nBe kind.<|end|>\n<|user name=Ana|>\nHi<|end|>\n<|assistant|>\nHello")


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 500)
    vectors = np.random.default_rng(1).normal(size=(1500, 24))
    vectors[7] = vectors[8] = vectors[9]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (None, [1.0] * 24), (3, table[3][1])]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame.where("vec_id % 25 = 0 or vec_id = 8")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for q in {r["query_id"] for r in found}:
        cosine = unit @ unit[q]
        cosine[q] = -2
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in mine], [cosine[r["vec_id"]] for r in mine])
        hits += len({r["vec_id"] for r in mine} & set(np.lexsort((np.arange(1500), -cosine))[:5]))
        total += 5
    assert total == 305 and hits / total >= 0.9
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 8][:2] == [7, 9]
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0


def neighbours_in(spark, vectors, queries):
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(frame, frame.where(F.col("vec_id").isin(queries))).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    return found


def test_every_query_gets_its_neighbours(spark):
    random = np.random.default_rng(3)
    few = random.normal(size=(6, 64))
    assert neighbours_in(spark, few, list(range(6))) == {i: set(range(6)) - {i} for i in range(6)}
    # Outliers beside a tight cluster lie further from their neighbours than most vectors.
    vectors = np.r_[random.normal(size=(1, 8)) + 0.02 * random.normal(size=(2000, 8)), random.normal(size=(40, 8))]
    outliers = list(range(2000, 2040))
    found, unit = neighbours_in(spark, vectors, outliers), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit @ unit.T - 9 * np.eye(len(unit))
    hits = sum(len(found[q] & set(np.argsort(-cosine[q], kind="stable")[:5])) for q in outliers)
    assert all(len(found[q]) == 5 for q in outliers) and hits >= 0.9 * 5 * len(outliers)
