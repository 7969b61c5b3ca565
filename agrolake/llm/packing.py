"""Packing tokenized documents into training windows with little padding.

Every document becomes token ids plus an end id. Full windows are cut off its front;
what remains is its tail. A plan for the tails is made from the number of tails of
each length alone: length combinations that fill a window exactly are listed, non-negative
least squares finds how often to use each so that together they consume the histogram,
the counts are rounded down to what there is, and the tails left over are packed greedily,
longest first. The plan has a few thousand rows however many documents there are.
Each tail finds its place in it by its number among the tails of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.shared import documents, stored

WINDOW = 2048
END_ID = 1
# Groups that number the tails of one length, so that a frequent length spans many tasks.
NUMBERING_GROUPS = 64
# Lengths counted as frequent when combinations of three and more are listed.
FREQUENT = 24
# Pieces that a task holds before it hands them on.
PIECES_PER_BATCH = 512
# How byte-level vocabularies split text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def byte_tokenizer(path: str):
    """Function from text to ids of the byte-level vocabulary in a tokenizer's JSON file.

    In such vocabularies ids are ranks of merges, so tiktoken's encoder, several times as
    fast as the file's own library, gives the same ids.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"] for t in model.get("added_tokens", [])}
    # These vocabularies write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in model["model"]["vocab"].items() if token not in special}
    marks = re.compile("|".join(map(re.escape, special))) if special else None
    ids = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_ordinary

    def of_text(text: str) -> list[int]:
        if marks is None or not marks.search(text):
            return encode(text)
        out, at = [], 0
        for found in marks.finditer(text):
            out += [*encode(text[at:found.start()]), ids[found[0]]]
            at = found.end()
        return out + encode(text[at:])
    return of_text


def pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
           keep_ids: bool = False) -> DataFrame:
    """Full windows and tail of every document: doc_id, start, length, ids_crc32, doc_tokens and, if asked, ids."""
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
              ("doc_tokens", pa.int64())] + [("ids", pa.list_(pa.int32()))] * keep_ids
    schema = pa.schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer_path)
        rows = [[] for _ in fields]
        full = lambda: pa.record_batch([pa.array(values, f.type) for values, f in zip(rows, schema)], schema=schema)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    for out, value in zip(rows, (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids),
                                                 piece.astype("i4"))):
                        out.append(value)
                    if len(rows[0]) >= PIECES_PER_BATCH:
                        yield full()
                        rows = [[] for _ in fields]
        yield full()

    ddl = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ddl)


def combinations(histogram: np.ndarray) -> list[tuple[int, ...]]:
    """Shallow combinations of present lengths that fill the window: all pairs, and deeper ones with frequent lengths.

    ``histogram[n]`` counts the tails of length n; its last index is the window.
    """
    window = len(histogram) - 1
    have = histogram > 0
    found = {(n, window - n) for n in range(window // 2, window) if have[n] and have[window - n]}
    if have[window]:
        found.add((window,))
    for a in np.argsort(-histogram, kind="stable")[:FREQUENT].tolist():
        if not have[a] or a == window:
            continue
        for times in range(1, min(8, (window - 1) // a) + 1):
            rest = window - a * times
            if have[rest]:
                found.add(tuple(sorted([a] * times + [rest], reverse=True)))
            found.update(tuple(sorted([a] * times + [b, rest - b], reverse=True))
                         for b in range(1, rest // 2 + 1) if have[b] and have[rest - b])
    return sorted(found)


def repeat_counts(combos: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """How often to use each combination: non-negative least squares by accelerated projected gradients."""
    if not combos:
        return np.zeros(0)
    row = np.repeat(np.arange(len(combos)), [len(c) for c in combos])
    length = np.array([n for c in combos for n in c])
    consumed = lambda x: np.bincount(length, x[row], len(histogram))
    # Largest row sum times largest column sum bounds the squared norm of the system.
    rate = 1 / (np.bincount(length).max() * np.bincount(row).max())
    x = ahead = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        error = consumed(ahead) - histogram
        new = np.maximum(0, ahead - rate * np.bincount(row, error[length], len(combos)))
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, x = new + (last - 1) / t * (new - x), new
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Windows to fill, as (lengths, number of such windows), that use up the histogram exactly."""
    window, left, plan = len(histogram) - 1, histogram.copy(), []
    combos = combinations(histogram)
    counts = repeat_counts(combos, histogram)
    for i in np.argsort(-counts, kind="stable"):
        lengths, uses = np.unique(combos[i], return_counts=True)
        times = min(int(round(counts[i])), int((left[lengths] // uses).min()))
        if times > 0:
            left[lengths] -= uses * times
            plan.append((combos[i], times))
    while left.any():
        room, chosen, free = window, [], left.copy()
        while (fit := np.flatnonzero(free[:room + 1])).size:
            chosen.append(int(fit[-1]))
            free[fit[-1]] -= 1
            room -= chosen[-1]
        lengths, uses = np.unique(chosen, return_counts=True)
        times = int((left[lengths] // uses).min())
        left[lengths] -= uses * times
        plan.append((tuple(chosen), times))
    return plan


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence_id and offset in that sequence.

    A null text is an empty one, which is its end id alone. Repeated rows are packed as
    often as they occur. An empty table gives no rows. Sequence ids are unique but have gaps.
    """
    every = stored(pieces(docs, tokenizer_path, window, keep_ids=keep_ids), "pieces")
    cut = every.where(F.col("length") < window)  # a full window is a sequence as it is
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(NUMBERING_GROUPS)).alias("part")
    counts = stored(cut.groupBy("length", group).count(), "length-counts")
    histogram = np.zeros(window + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():  # one row per length
        histogram[length] = n

    places, used, sequence = [], np.zeros(window + 1, np.int64), 0
    for lengths, times in packing_plan(histogram):
        offset = 0
        for length in dict.fromkeys(lengths):
            uses = lengths.count(length)
            places.append((length, int(used[length]), int(used[length]) + uses * times, uses, sequence, offset))
            used[length] += uses * times
            offset += length * uses
        sequence += times
    plan = docs.sparkSession.createDataFrame(
        places, "at_length long, first long, past long, uses long, first_sequence long, first_offset long")

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("length").alias("l"), F.col("part").alias("p"), F.coalesce(
        F.sum("count").over(earlier), F.lit(0)).alias("before"))
    by_group = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    numbered = cut.withColumn("part", group).withColumn("k", F.row_number().over(by_group) - 1)
    numbered = numbered.join(starts, (F.col("length") == F.col("l")) & (F.col("part") == F.col("p")))
    number = F.col("before") + F.col("k")
    # The plan is bounded by the window's lengths, not by the documents.
    placed = numbered.withColumn("number", number).join(
        F.broadcast(plan), (F.col("length") == F.col("at_length")) & (F.col("number") >= F.col("first"))
        & (F.col("number") < F.col("past")))
    nth = F.col("number") - F.col("first")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    ids = ["ids"] * keep_ids
    tails = placed.select(
        *columns, (F.col("first_sequence") + F.floor(nth / F.col("uses"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("uses") * F.col("length")).cast("long").alias("offset"), *ids)
    whole = every.where(F.col("length") == window).select(
        *columns, (F.lit(sequence) + F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"), *ids)
    return tails.unionByName(whole)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens of the byte-level vocabulary."""
    return pack(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
