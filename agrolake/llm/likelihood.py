"""Likelihood of texts under a hidden Markov language model.

The model moves between a few latent states, one step per word. A state emits a word
class (words are dealt to classes by a hash; the end of a text is a class of its own),
and the class emits the word in proportion to its count in the training documents. The
states come to stand for languages and kinds of text, so words are expected where their
company makes them likely.

Training is Baum-Welch. A bounded sample of word sequences gives a starting point; then
every task computes the expected counts of its documents, these are summed over tasks,
and the sums give the next model, over all training documents. The likelihood of a text
is exact: the forward recursion runs over the whole text, scaled at each step.

Word counts grow with the corpus, so they are never held in one place. Only the most
frequent words' counts go to every task; the others are joined by word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.shared import documents, hash_share, stored

STATES = 6
CLASSES = 2048
END = CLASSES
# Words whose counts are sent to every task.
FREQUENT_WORDS = 50_000
# Word sequences for training, and how many of them give the starting point.
SEQUENCE = 64
START_SEQUENCES = 4096
START_ROUNDS = 25
ROUNDS = 2


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def classes_of(words: list[bytes]) -> np.ndarray:
    """Word classes of a text's words and its end."""
    found = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % CLASSES
    return np.append(found, END).astype(np.int16)


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of each next state and of each class in a state."""

    first: np.ndarray
    next: np.ndarray
    emit: np.ndarray  # classes by states

    @staticmethod
    def from_counts(first: np.ndarray, next_: np.ndarray, emit: np.ndarray) -> HiddenMarkovModel:
        """Model from expected counts, each raised a little so that nothing is impossible."""
        share = lambda c, axis: (c / c.sum(axis, keepdims=True)).astype(np.float32)
        floor = 0.1 * (emit.sum(1, keepdims=True) + 1) / (emit.sum() + len(emit))
        return HiddenMarkovModel(share(first + 0.1, 0), share(next_ + 0.1, 1), share(emit + floor, 0))

    def expected_counts(self, sequences: np.ndarray):
        """Expected counts of equally long ``sequences`` (classes; -1 after a shorter one's end)."""
        steps, n = sequences.shape[1], len(sequences)
        forward = np.zeros((steps, n, len(self.first)), np.float32)
        live = sequences >= 0
        seen = [self.emit[np.maximum(sequences[:, t], 0)] for t in range(steps)]
        for t in range(steps):
            ahead = self.first if t == 0 else forward[t - 1] @ self.next
            state = ahead * seen[t]
            state /= state.sum(1, keepdims=True)
            forward[t] = np.where(live[:, t:t + 1], state, forward[t - 1] if t else state)
        moves, emit = np.zeros(self.next.shape), np.zeros(self.emit.shape)
        back = np.ones((n, len(self.first)), np.float32)
        for t in range(steps - 1, -1, -1):
            use = live[:, t]
            share = forward[t] * back
            share /= share.sum(1, keepdims=True)
            for k in range(len(self.first)):
                emit[:, k] += np.bincount(sequences[use, t], share[use, k], len(emit))
            if t:
                ahead = seen[t] * back
                scale = ((forward[t - 1] @ self.next) * ahead).sum(1, keepdims=True)
                moves += self.next * (forward[t - 1][use].T @ (ahead / scale)[use])
                earlier = ahead @ self.next.T
                earlier /= earlier.sum(1, keepdims=True)
                back = np.where(use[:, None], earlier, back)
        return share[live[:, 0]].sum(0), moves, emit

    def log10_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each class sequence, by the scaled forward recursion, longest first."""
        length = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-length, kind="stable")
        start = (np.cumsum(length) - length)[order]
        joined = np.concatenate(texts)
        active = np.searchsorted(-length[order], -np.arange(1, length.max() + 1), "right")
        total, state = np.zeros(len(texts)), np.tile(self.first, (len(texts), 1))
        for t, k in enumerate(active):
            ahead = state[:k] @ self.next if t else state
            state = ahead * self.emit[joined[start[:k] + t]]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:k] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out


def _sequences(texts: Iterator[str | None]) -> np.ndarray:
    """Class sequences of ``SEQUENCE`` steps; a text's last one is filled up with -1."""
    parts = []
    for text in texts:
        found = classes_of(words_of(text))
        rows = -(-len(found) // SEQUENCE)
        parts.append(np.pad(found, (0, rows * SEQUENCE - len(found)), constant_values=-1).reshape(rows, SEQUENCE))
    return np.concatenate(parts) if parts else np.zeros((0, SEQUENCE), np.int16)


def train(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS, seed: int = 3) -> HiddenMarkovModel:
    """Baum-Welch over all texts of ``docs``, started from ``START_SEQUENCES`` sequences chosen by a hash."""
    random = np.random.default_rng(seed)
    emit = random.uniform(0.5, 1.5, (CLASSES + 1, states))
    model = HiddenMarkovModel.from_counts(np.ones(states), np.ones((states, states)) + 20 * np.eye(states), emit)

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _sequences(text.as_py() for text in batch.column(0))
            # A task sends its candidates of lowest hash; the lowest of all are the sample.
            mark = np.array([zlib.crc32(r.tobytes()) for r in rows], np.int64)
            low = np.argsort(mark, kind="stable")[:START_SEQUENCES]
            yield pa.record_batch({"mark": mark[low], "row": pa.array([rows[i].tobytes() for i in low], pa.binary())})

    share = START_SEQUENCES / max(docs.count(), 1)
    few = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) <= int(1_000_000 * share))
    start = few.select("text").mapInArrow(some, "mark long, row binary").orderBy("mark", "row").limit(START_SEQUENCES)
    rows = [np.frombuffer(r["row"], np.int16) for r in start.collect()]
    for _ in range(START_ROUNDS if rows else 0):
        model = HiddenMarkovModel.from_counts(*model.expected_counts(np.array(rows)))

    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states * (1 + states + CLASSES + 1))
            for batch in batches:
                rows = _sequences(text.as_py() for text in batch.column(0))
                for i in range(0, len(rows), 8192):
                    total += np.concatenate([c.ravel() for c in model.expected_counts(rows[i:i + 8192])])
            # One row per state and part keeps the sum over tasks small.
            yield pa.record_batch({"slot": np.arange(len(total)), "n": total})

        summed = docs.select("text").mapInArrow(count, "slot long, n double").groupBy("slot").agg(F.sum("n").alias("n"))
        counts = np.zeros(states * (1 + states + CLASSES + 1))
        for slot, n in summed.collect():  # the model's own size
            counts[slot] = n
        parts = np.split(counts, [states, states + states * states])
        model = HiddenMarkovModel.from_counts(parts[0], parts[1].reshape(states, states), parts[2].reshape(-1, states))
    return model


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each word (binary) in all texts (``n``) and in the training texts (``c``), ends left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for training, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen[training].update(words_of(text.as_py()))
            for training, found in enumerate(seen):
                n = np.fromiter(found.values(), np.int64, len(found))
                yield pa.record_batch({"word": pa.array(found.keys(), pa.binary()), "n": n, "c": n * training})
    rows = docs.select("training", "text").mapInArrow(count, "word binary, n long, c long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def text_likelihoods(docs: DataFrame) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text, training), learned from those where ``training`` is true.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score and score (log10
    probabilities). A null text is an empty one, of which only the end is scored. Repeated
    rows are scored as often as they occur.
    """
    model = train(docs.where("training"))
    counts = stored(word_counts(docs), "word-counts")
    ends = docs.where("training").count()
    word_class = (F.crc32("word") % CLASSES).alias("class")
    by_class = np.zeros(CLASSES + 1)
    for k, total in counts.where("c > 0").groupBy(word_class).agg(F.sum(F.col("c") + 1)).collect():
        by_class[k] = total
    by_class[END] = ends
    words, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.when(F.col("c") > 0, 1))).first()
    tokens, distinct = words + ends, distinct + (ends > 0)
    base = np.log10(tokens + distinct + 1)
    # Each class keeps room for one word that training never met.
    class_base = np.log10(by_class + 1)
    # Numbers of words per sixteenth of a doubling of their count show which counts are frequent.
    step = F.floor(F.log2(F.col("n") + 0.0) * 16).alias("step")
    least, found = float("inf"), 0
    for row in counts.groupBy(step).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        found += row["words"]
        if found > FREQUENT_WORDS:
            break
        least = row["step"]
    frequent = counts.where(step >= least)
    known = {bytes(r["word"]): r["c"] for r in frequent.collect()}
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log = {w: np.log10(c + 1) if c else -1.0 for w, c in sent.value.items()}
        for batch in batches:
            classes: list[np.ndarray] = []
            out: dict[str, list] = {"n_tokens": [], "n_known": [], "logs": [], "within": [], "rare": []}
            for text in batch.column(1):  # only one text's words are held at a time
                found = words_of(text.as_py())
                kinds = classes_of(found)
                classes.append(kinds)
                logs = list(map(log.get, found))
                rare = [w for w, x in zip(found, logs) if x is None] if None in logs else []
                values = np.array([x for x in logs if x is not None] if rare else logs, float)
                out["n_tokens"].append(len(kinds))
                out["n_known"].append(int((values >= 0).sum()) + (ends > 0))
                out["logs"].append(float(np.maximum(values, 0).sum() + np.log10(ends + 1)))
                # The end is the only member of its class.
                out["within"].append(float(class_base[kinds[:-1]].sum() + np.log10(ends + 1)))
                out["rare"].append(rare)
            arrays = {k: pa.array(v, pa.list_(pa.binary())) if k == "rare" else pa.array(v) for k, v in out.items()}
            yield pa.record_batch({"doc_id": batch.column(0), "training": batch.column(2), **arrays,
                                   "states": model.log10_likelihoods(classes)})

    scored = docs.select(F.col("doc_id").cast("long"), "text", "training").mapInArrow(
        score, "doc_id long, training boolean, n_tokens long, n_known long, logs double, within double, "
               "rare array<binary>, states double").withColumn("row", F.monotonically_increasing_id())
    scored = stored(scored, "frequent-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "c"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("c") + 1.0)).alias("rare_logs"),
                                   F.count(F.when(F.col("c") > 0, 1)).alias("rare_known"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(base)).alias("base_score"),
        (logs - F.col("within") + F.col("states")).alias("score"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of the ids."""
    fold = hash_share(F.col("doc_id"), 7)
    return text_likelihoods(documents(spark, sf_dir).select("doc_id", "text", (fold != 2).alias("training"))).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
