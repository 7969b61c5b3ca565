"""Toxicity scores by a factorization machine over hashed terms.

Terms are a text's distinct words and their beginnings, which inflected forms share,
hashed into buckets. A linear model adds up the weights of single terms; the machine
also learns a short vector per term whose products weigh pairs, such as an insult met
together with the mention of a group.

The machine is fitted on a bounded sample of labelled documents (``SAMPLE_DOCUMENTS``),
over the terms that go with the label most clearly. All documents are scored whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.shared import documents, hash_share, stored

SAMPLE_DOCUMENTS = 12_000
BUCKETS = 1 << 18
# Terms the machine weighs, and the chi-square a term's tie to the label must exceed (p < 0.001).
MOST_TERMS = 1024
LEAST_ASSOCIATION = 12.0
STEMS = (4, 5, 6)
THRESHOLD = 0.7
# Words whose terms a task remembers; only speed depends on it.
REMEMBERED = 300_000

_words = re.compile(r"[^\W\d_]+").findall


def word_buckets(word: str) -> list[int]:
    """Buckets of a word and its beginnings."""
    terms = [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]
    return [zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in terms]


@dataclass
class FactorizationMachine:
    """Log-odds ``bias + sum(weight) + sum over pairs of factor products`` of the present terms."""

    terms: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def log_odds(self, present: Iterable[int]) -> float:
        """Log-odds from the positions of present terms in ``terms``."""
        at = list(present)
        if not at:
            return self.bias
        v = self.factors[at]
        return float(self.bias + self.weight[at].sum() + 0.5 * (v.sum(0) ** 2 - (v * v).sum(0)).sum())


def fit_machine(terms: np.ndarray, present: np.ndarray, labels: np.ndarray, factors: int = 8, steps: int = 300,
                rate: float = 0.05, shrink: float = 1e-4, seed: int = 5) -> FactorizationMachine:
    """Fit by Adam on logistic loss; ``present`` is documents by terms, 0 or 1."""
    x, y = present.astype(np.float32), labels.astype(np.float32)
    n = max(len(y), 1)
    params = {"bias": np.array(np.log((y.sum() + 1) / (n - y.sum() + 1)), np.float32),
              "weight": np.zeros(len(terms), np.float32),
              "factors": np.random.default_rng(seed).normal(0, 0.05, (len(terms), factors)).astype(np.float32)}
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    for step in range(1, (steps if len(terms) and len(y) else 0) + 1):
        w, v = params["weight"], params["factors"]
        sums = x @ v
        z = params["bias"] + x @ w + 0.5 * ((sums * sums).sum(1) - x @ (v * v).sum(1))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / np.float32(n)
        slopes = {"bias": error.sum(), "weight": x.T @ error + shrink * w,
                  "factors": x.T @ (error[:, None] * sums) - v * (x.T @ error)[:, None] + shrink * v}
        for k, slope in slopes.items():
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope ** 2
            change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
            params[k] = (params[k] - rate * change).astype(np.float32)
    return FactorizationMachine(terms, float(params["bias"]), params["weight"], params["factors"])


def learn(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on at most ``SAMPLE_DOCUMENTS`` documents of ``labels`` (doc_id, toxic), chosen by a hash of their id.

    Labels other than 0 and 1 are left out; of repeated labels the highest counts.
    Without labels of both kinds every text gets the share of toxic labels as its score.
    """
    sample = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    sample = stored(sample, "labelled-sample")

    @F.udf("array<int>")
    def buckets(text):
        return sorted({b for w in set(_words((text or "").lower())) for b in word_buckets(w)})

    # At most SAMPLE_DOCUMENTS rows of two numbers are broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", buckets("text").alias("b"))
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "labelled-terms")
    n, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    having = texts.select("toxic", F.explode("b").alias("b")).groupBy("b").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("t"))
    spread = F.col("n") * (n - F.col("n")) * (toxic * (n - toxic) / max(n, 1) ** 2)
    chi = (F.col("t") - F.col("n") * (toxic / max(n, 1))) ** 2 * n / F.nullif(spread, F.lit(0.0))
    best = having.where("n >= 3").withColumn("chi", chi).where(F.col("chi") > LEAST_ASSOCIATION)
    terms = np.array(sorted(r[0] for r in best.orderBy(F.desc("chi"), "b").limit(MOST_TERMS).select("b").collect()), np.int64)
    kept = F.array_intersect("b", F.array(*[F.lit(int(t)) for t in terms]).cast("array<int>"))
    rows = texts.select("row", "toxic", kept.alias("b")).orderBy("row").collect()
    present = np.zeros((len(rows), len(terms)), np.float32)
    for i, row in enumerate(rows):
        present[i, np.searchsorted(terms, row["b"])] = 1
    return fit_machine(terms, present, np.array([r["toxic"] for r in rows], np.float32))


def toxicity(machine: FactorizationMachine) -> Callable:
    """Column function from text to the probability that it is toxic; null counts as empty."""
    place = {int(b): i for i, b in enumerate(machine.terms)}

    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        known: dict[str, tuple[int, ...]] = {}
        scores = []
        for text in texts:
            present: set[int] = set()
            for word in set(_words((text or "").lower())):
                at = known.get(word)
                if at is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    at = known[word] = tuple(place[b] for b in word_buckets(word) if b in place)
                if at:
                    present.update(at)
            scores.append(machine.log_odds(sorted(present)))
        return pd.Series(1 / (1 + np.exp(-np.clip(scores, -30, 30))))
    return of_texts


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels a machine may learn from; every third document, by a hash of its id, is held out."""
    return labels.where(hash_share(F.col("doc_id"), 3) != 1)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score below ``threshold``, with all their columns."""
    machine = learn(docs, training_labels(labels))
    return docs.withColumn("_toxicity", toxicity(machine)("text")).where(F.col("_toxicity") < threshold).drop("_toxicity")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds of the ids."""
    docs = documents(spark, sf_dir)
    machine = learn(docs, training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    scored = docs.select("doc_id", (hash_share(F.col("doc_id"), 3) == 1).alias("held_out"),
                         toxicity(machine)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
