"""SimHash groups against all pairs, in sparse and in crowded postings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from agrolake.llm import near_duplicates as nd
from tests.llm import rows


def groups_of_all_pairs(prints: list[int]) -> dict[int, int]:
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("crowded", [2, 64])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, crowded):
    monkeypatch.setattr(nd, "CROWDED", crowded)
    draw = random.Random(1)
    centres = [draw.getrandbits(63) for _ in range(12)]
    prints = sorted({c ^ sum(1 << draw.randrange(62) for _ in range(draw.randrange(5))) for c in centres for _ in range(30)})
    want = groups_of_all_pairs(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "f long")
    found = dict(nd.connected(nd.fingerprint_links(frame)).collect())
    assert {p: found.get(p, p) for p in prints} == want


def test_copies_group_and_one_stays(spark):
    docs = rows.documents(spark)
    found = nd.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r["component_id"] for r in found if r["doc_id"] in range(60, 65)} == {60}
    assert {r["fingerprint"] for r in found if r["doc_id"] in (71, 72, 73)} == {"0" * 16}
    kept = [r["doc_id"] for r in nd.drop_near_duplicates(docs).collect()]
    assert kept.count(60) == 1 and not set(kept) & {61, 62, 63, 64, 72, 73} and kept.count(5) == 1
    assert nd.near_duplicate_groups(rows.none(spark)).count() == 0


def test_short_text_is_one_shingle():
    assert nd.text_simhash("One TWO", 3) == nd.text_simhash("one  two", 3) != 0
    assert nd.text_simhash(None, 3) == nd.text_simhash(" ", 3) == 0


def test_a_clean_text_outlives_a_copy_with_its_id(spark):
    texts = [(1, rows.prose(1)), (7, rows.prose(1)), (7, rows.prose(2)), (7, rows.prose(2)), (8, rows.prose(3))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = nd.drop_near_duplicates(docs.withColumn("fingerprint", F.lit(0)))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [texts[0], texts[2], texts[4]]
