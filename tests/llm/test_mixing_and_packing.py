"""Source targets and samples, and exact packing of token windows."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agrolake.llm import mixing, packing
from tests.llm import rows


def test_mix_meets_targets_and_repeats(spark):
    docs = rows.documents(spark, 400).withColumn("size", mixing.word_count()).select("doc_id", "source", "size")
    taken = mixing.with_copies(docs, mixing.sample_plan(docs)).collect()
    again = mixing.with_copies(docs.repartition(3), mixing.sample_plan(docs.repartition(3))).collect()
    key = lambda r: (r["doc_id"] or -1, r["size"], r["copies"])
    assert sorted(map(key, taken)) == sorted(map(key, again))
    assert all(0 <= r["copies"] <= 3 for r in taken)
    words, target = defaultdict(int), {}
    for r in taken:
        words[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert sum(t or 0 for t in target.values()) == pytest.approx(sum(r["size"] for r in taken))
    for source in ("s0", "s1", "s2", "s3"):
        assert words[source] == pytest.approx(target[source], rel=0.05)


def test_targets_stop_at_the_most_repeats(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 90)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1)).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 800.0, None: 270.0})


def test_mix_keeps_columns_of_any_name(spark):
    docs = rows.documents(spark).withColumns({"target": F.lit("x"), "size": F.lit(-1), "copies": F.col("doc_id")})
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.select("target", "size").distinct().collect() == [("x", -1)]


def test_mix_of_nothing(spark):
    assert mixing.mix(rows.none(spark)).count() == 0


def test_windows_hold_every_id_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = rows.documents(spark)
    odd = spark.createDataFrame([(900, "  tabs\t\tand   spaces \n\n<|endoftext|> 'll naïve 北京 🙂", None, None, 1)], rows.SCHEMA)
    docs = docs.union(odd)
    packed = packing.pack(docs, path, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in docs.collect())
    parts = defaultdict(list)
    for r in packed:
        assert zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        parts[r["doc_id"], r["doc_tokens"]].append(r)
    whole = [[i for r in sorted(p, key=lambda r: r["start"]) for i in r["ids"]] for k, p in parts.items() if k[0] != 5]
    assert sorted(whole) == sorted(w for w in want if w in whole) and sum(map(len, want)) == sum(r["length"] for r in packed)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.WINDOW
    assert packing.pack(rows.none(spark), path).count() == 0


def test_plan_uses_up_any_histogram():
    random = np.random.default_rng(2)
    for hot in (0, 300, 1100):
        histogram = np.bincount(random.integers(1, 2048, 5000), minlength=2049)
        histogram[hot] += 2500 * (hot > 0)
        used, windows = np.zeros(2049, int), 0
        for lengths, times in packing.packing_plan(histogram):
            assert sum(lengths) <= 2048
            np.add.at(used, list(lengths), times)
            windows += times
        assert (used == histogram).all()
        # Most tails of 1,100 tokens find no partner: two of them don't fit, and shorter ones are too few.
        assert (histogram * np.arange(2049)).sum() / (windows * 2048) > (0.97 if hot < 1024 else 0.6)
