"""Near-duplicate documents by 64-bit SimHash and a byte-position index.

A document's fingerprint has a bit set where more than half of its word shingles'
hashes have it set. Fingerprints link when at most ``max_bits`` bits differ, and
documents connected by links, over any number of steps, form one group.

Two fingerprints that differ in two bits differ in at most two of their eight
bytes, so they share at least six bytes at equal positions. The index posts each
distinct fingerprint under six keys of four positional bytes each; any six shared
bytes cover one of those keys. Pairs met under a key are tallied by the positional
bytes they share, those below the guaranteed minimum are dropped, and the rest are
verified bit by bit. A posting with more than ``CROWDED`` fingerprints would emit
too many pairs; its members are instead grouped around every fingerprint within one
bit of them. Two fingerprints at most two bits apart always share such a centre and
members of one centre are never further apart, so no link is lost and none is made up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from agrolake.llm.shared import documents, stored

CROWDED = 64
MAX_BITS = 2
SHINGLE_WORDS = 3


def text_simhash(text: str | None, shingle_words: int) -> int:
    """Unsigned SimHash of a text; 0 for a text that is null or has no word."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), map(b" ".join, grams)), np.uint64)
    set_bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def simhash(shingle_words: int = SHINGLE_WORDS) -> Callable:
    """Column function from text to its SimHash as a signed long."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        values = np.array([text_simhash(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))
    return of_texts


def _byte(column: str, position: int):
    return F.shiftrightunsigned(F.col(column), 8 * position).bitwiseAND(F.lit(255))


def _digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) between distinct fingerprints (column ``f``) of at most ``max_bits`` differing bits.

    The links connect exactly the fingerprints that all such pairs connect.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the index guarantees a shared key for at most two differing bits")
    blocks = [F.shiftrightunsigned("f", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    keys = [F.lit(n << 32) + F.shiftleft(blocks[i], 16) + blocks[j]
            for n, (i, j) in enumerate(combinations(range(4), 2))]
    postings = prints.select("f", F.explode(F.array(*keys)).alias("key"))
    shared = stored(postings.join(postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"),
                    "simhash-postings")

    small = shared.where(F.col("n") <= CROWDED)
    pairs = small.select("key", F.col("f").alias("u")).join(small.select("key", F.col("f").alias("v")), "key")
    tally = sum(F.when(_byte("u", i) == _byte("v", i), 1).otherwise(0) for i in range(8))
    near = (pairs.where(F.col("u") < F.col("v")).where(tally >= 8 - max_bits)
            .where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits).select("u", "v"))

    crowd = shared.where(F.col("n") > CROWDED).select("f").distinct()
    if max_bits == 2:
        flips = [F.col("f"), *(F.col("f").bitwiseXOR(F.lit(np.uint64(1 << i).astype(np.int64).item()))
                               for i in range(64))]
        balls = crowd.select("f", F.explode(F.array(*flips)).alias("centre"))
    else:  # one bit apart: equal once that bit is cleared; equal fingerprints need no link
        cleared = [F.struct(F.lit(i).alias("bit"), F.col("f").bitwiseAND(
            F.lit((~np.uint64(1 << i)).astype(np.int64).item())).alias("rest")) for i in range(64 * max_bits)]
        balls = crowd.select("f", F.explode(F.array(*cleared)).alias("centre")) if cleared else \
            crowd.select("f", F.col("f").alias("centre"))
    hubs = balls.groupBy("centre").agg(F.min("f").alias("hub"), F.count("*").alias("n")).where("n > 1")
    around = balls.join(hubs, "centre").where("hub < f").select(F.col("hub").alias("u"), F.col("f").alias("v"))
    return near.unionByName(around).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Smallest node reachable (``root``) from each linked ``node`` that is not its own root.

    Alternates two steps that hang every node's neighbours on their smallest one
    until each component is a star, in about as many rounds as the logarithm of its size.
    """
    def mark(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    links = stored(links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")), "links")
    before = None
    while (now := mark(links)) != before:
        before = now
        both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("m").alias("u"), "v").distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").where("u > m").select(F.col("m").alias("u"), F.col("u").alias("v"))
        links = stored(small.unionByName(least.select(F.col("m").alias("u"), "v")).distinct(), "links")
    return links.select(F.col("v").alias("node"), F.col("u").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, its fingerprint (16 hex digits) and the smallest doc_id of its group.

    Null, empty and blank texts have fingerprint zero and group like any other;
    repeated rows each get a row. A group whose ids are all null has a null id.
    """
    hashed = stored(docs.select("doc_id", simhash(shingle_words)("text").alias("f")), "simhash")
    prints = stored(hashed.groupBy("f").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected(fingerprint_links(prints.select("f"), max_bits)).withColumnRenamed("node", "f")
    rooted = prints.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("f", "component_id")
    return hashed.join(groups, "f").select(
        "doc_id", _digits(F.col("f")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns.

    Of repeated rows of that document one stays. Documents without an id all stay, since
    nothing tells them apart. Different texts under one id are judged each for itself.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id", "fingerprint").distinct(), "copies")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    repeated = stored(repeated, "repeated-ids")
    once = docs.join(repeated, "doc_id", "left_anti").join(copies, "doc_id", "left_anti")
    rows = docs.join(repeated, "doc_id", "left_semi").select(
        F.struct(*docs.columns).alias("row"), "doc_id", _digits(simhash(shingle_words)("text")).alias("fingerprint"))
    rows = rows.join(copies, ["doc_id", "fingerprint"], "left_anti").dropDuplicates(["doc_id", "fingerprint"])
    return once.select(docs.columns).unionByName(rows.select("row.*"))


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-equal documents over three-word shingles, at most two fingerprint bits apart."""
    return near_duplicate_groups(documents(spark, sf_dir))
