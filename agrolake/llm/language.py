"""Language of texts and of the spans inside mixed-language texts.

Letters' script ranges first narrow the languages a word can belong to. Each word then
gets a score per language from its letter triples, and the Viterbi algorithm labels the
words so that the scores are best in total, where every change of language costs a
penalty. Runs of equal labels are the spans; a text's language has the most letters.

Triples are counted in a bounded sample of labelled documents (``SAMPLE_DOCUMENTS``), of which
every language has an equal share. Texts are labelled whole. Long ones are searched in
sections of ``SECTION`` words that see ``MARGIN`` words of their neighbours on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.shared import documents, hash_share

SAMPLE_DOCUMENTS = 20_000
BUCKETS = 1 << 15
SECTION = 4096
MARGIN = 512
SWITCH = 12.0
# Letters of texts labelled at a time.
BLOCK = 2_000_000
UNKNOWN = "und"

# First code points of script ranges and their scripts; "" marks a range of no listed script.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, ""), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "Odia"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, ""),
    (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, ""), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, ""),
    (0x3040, "Kana"), (0x3100, ""), (0x3400, "Han"), (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""),
    (0xF900, "Han"), (0xFB00, ""), (0x20000, "Han"), (0x32000, ""),
]
_FIRST = np.array([s[0] for s in SCRIPTS])
_NAMES = sorted({s[1] for s in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(s[1]) for s in SCRIPTS])


def word_triples(texts: list[str]):
    """Words of joined texts: triple bucket and script of each letter, first letter of each word, start of each text.

    Returns (buckets, scripts, word starts among the letters, code point of each letter, first code point of each text).
    """
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
    present = np.flatnonzero(np.bincount(codes))
    small, letter = np.zeros(int(codes.max()) + 1, np.uint64), np.zeros(int(codes.max()) + 1, bool)
    for c in present:
        char = chr(c)
        letter[c] = char.isalpha()
        small[c] = ord(char.lower()[0]) if letter[c] else 32
    is_letter = letter[codes]
    lower = small[codes]
    at = np.flatnonzero(is_letter)
    before = lower[np.maximum(at - 1, 0)] if len(at) else lower[:0]
    before = np.where(at == 0, np.uint64(32), before)
    mixed = (before * np.uint64(0x9E3779B1) + lower[at] * np.uint64(0x85EBCA77) + lower[at + 1] * np.uint64(0xC2B2AE3D))
    buckets = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)
    scripts = _SCRIPT[np.searchsorted(_FIRST, codes[at], "right") - 1]
    first = np.flatnonzero(np.r_[True, np.diff(at) > 1]) if len(at) else at
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return buckets, scripts, first, at, np.cumsum(np.r_[0, lengths + 1])[:-1]


@dataclass
class LanguageModel:
    """Score of each triple bucket per language, and the scripts each language is written in."""

    languages: list[str]
    scores: np.ndarray
    written_in: np.ndarray

    def word_labels(self, texts: list[str]):
        """Language number of every word, with each word's first and past-last code point, letters and text number."""
        buckets, scripts, first, at, starts = word_triples(texts)
        if not len(first):
            empty = np.zeros(0, np.int64)
            return empty, empty, empty, empty, empty
        score = np.add.reduceat(self.scores[buckets], first, axis=0)
        letters = np.diff(np.r_[first, len(at)])
        allowed = self.written_in[scripts[first]]
        # A script that no learned language uses says nothing.
        score = np.where(allowed | ~allowed.any(1, keepdims=True), score, -1e6)
        of_text = np.searchsorted(starts, at[first], "right") - 1
        labels = self._viterbi(score, of_text)
        begin = at[first] - starts[of_text]
        return labels, begin, begin + letters, letters, of_text

    def _viterbi(self, score: np.ndarray, of_text: np.ndarray) -> np.ndarray:
        """Best labels of all words; sections of one text overlap, and each keeps the labels of its own words."""
        n = len(score)
        text_start = np.flatnonzero(np.r_[True, np.diff(of_text) > 0])
        text_end = np.r_[text_start[1:], n]
        nth = np.arange(n) - np.repeat(text_start, text_end - text_start)
        begin = np.flatnonzero(nth % SECTION == 0)
        text = np.searchsorted(text_start, begin, "right") - 1
        end = np.minimum(begin + SECTION, text_end[text])
        first, last = np.maximum(begin - MARGIN, text_start[text]), np.minimum(end + MARGIN, text_end[text])
        length = last - first
        words = np.arange(length.sum()) + np.repeat(first - (np.cumsum(length) - length), length)
        own = (words >= np.repeat(begin, length)) & (words < np.repeat(end, length))
        return self._best_paths(score[words], length)[own]

    def _best_paths(self, score: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Best labels of sections that lie one after another; they advance together, longest first."""
        n, begin = len(score), np.cumsum(length) - length
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        active = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
        came_from = np.zeros(score.shape, np.int16)
        best, own = score[begin].copy(), np.arange(score.shape[1], dtype=np.int16)
        ends = np.zeros(len(begin), np.int64)
        for t in range(1, length[0] + 1):
            k = active[t] if t < length[0] else 0
            if k < len(best):
                ends[k:len(best)] = best[k:].argmax(1)
                best = best[:k]
            if not k:
                break
            top = best.argmax(1)
            switched = best[np.arange(k), top] - SWITCH
            stay = best >= switched[:, None]
            rows = begin[:k] + t
            came_from[rows] = np.where(stay, own, top[:, None])
            best = np.where(stay, best, switched[:, None]) + score[rows]
        labels, state = np.zeros(n, np.int64), ends
        for t in range(length[0] - 1, -1, -1):
            k = active[t]
            rows = begin[:k] + t
            labels[rows] = state[:k]
            state[:k] = came_from[rows, state[:k]]
        return labels


def learn(docs: DataFrame) -> LanguageModel:
    """Count triples and scripts per language in at most about ``SAMPLE_DOCUMENTS`` documents with a ``lang``.

    Each language has an equal share of the sample, so a rare one is learned however large the
    others grow. A hash of doc_id chooses its documents. Without any labelled text the model
    has no language.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").count().collect()  # one row per language
    wanted = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], SAMPLE_DOCUMENTS / len(sizes) / r["count"])])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50)) / F.lit(float(1 << 50))
    chosen = labelled.where(place < F.element_at(wanted, F.col("lang"))) if sizes else labelled

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                buckets, scripts, first, _, _ = word_triples([text.as_py()])
                total = totals.setdefault(lang, np.zeros(BUCKETS + len(_NAMES), np.int64))
                np.add.at(total, buckets, 1)
                np.add.at(total, BUCKETS + scripts[first], 1)
        for lang, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(slots), pa.string()), "slot": slots, "n": total[slots]})

    rows = chosen.select("lang", "text").mapInArrow(count, "lang string, slot long, n long").groupBy("lang").agg(
        F.collect_list(F.struct("slot", "n")).alias("counts"))
    # One row per language; its slots are bounded by the buckets.
    summed = rows.select("lang", "counts").orderBy("lang").collect()
    counts = np.zeros((len(summed), BUCKETS + len(_NAMES)))
    for i, row in enumerate(summed):
        np.add.at(counts[i], [c["slot"] for c in row["counts"]], [c["n"] for c in row["counts"]])
    triples, words = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    log = np.log(triples / triples.sum(1, keepdims=True)) if len(summed) else triples
    scores = (log - log.mean(0)).T if len(summed) else np.zeros((BUCKETS, 0))
    written_in = (words >= 0.01 * words.sum(1, keepdims=True)).T
    return LanguageModel([r["lang"] for r in summed], np.ascontiguousarray(scores, np.float32), written_in)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred, score and spans of (start, end, lang) in code points.

    The score is the share of the letters labelled with the winning language. A text that
    is null or has no letter is ``und`` with score 0 and no span.
    """
    def blocks(texts: list[str]) -> Iterator[list[str]]:
        part, size = [], 0
        for text in texts:
            if part and size + len(text) > BLOCK:
                yield part
                part, size = [], 0
            part.append(text)
            size += len(text)
        if part:
            yield part

    languages = np.array([*model.languages, UNKNOWN], object)
    kinds = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, bounds = [], [], [0]
            starts, ends, langs = [], [], []
            for texts in blocks([t or "" for t in batch.column(1).to_pylist()]):
                n = len(languages) - 1
                found = model.word_labels(texts) if n else [np.zeros(0, np.int64)] * 5
                labels, begin, end, letters, of_text = found
                total = np.bincount(of_text * max(n, 1) + labels, letters, len(texts) * max(n, 1)).reshape(len(texts), -1)
                top, all_letters = total.argmax(1), total.sum(1)
                names += languages[np.where(all_letters > 0, top, n)].tolist()
                scores.append(total[np.arange(len(texts)), top] / np.maximum(all_letters, 1))
                new = np.flatnonzero(np.r_[True, (np.diff(labels) != 0) | (np.diff(of_text) != 0)]) if len(labels) else labels
                last = np.r_[new[1:], len(labels)][:len(new)] - 1
                starts.append(begin[new])
                ends.append(end[last])
                langs.append(labels[new])
                bounds += (bounds[-1] + np.cumsum(np.bincount(of_text[new], minlength=len(texts)))).tolist()
            flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, ends, langs)]
            spans = pa.StructArray.from_arrays(
                [pa.array(flat[0], pa.int32()), pa.array(flat[1], pa.int32()),
                 pa.array(languages[flat[2].astype(np.int64)].tolist(), pa.string())], fields=list(kinds))
            yield pa.record_batch({
                "doc_id": batch.column(0), "lang_pred": pa.array(names, pa.string()),
                "score": np.concatenate(scores) if scores else np.zeros(0),
                "spans": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the ids."""
    docs = documents(spark, sf_dir)
    model = learn(docs.where(hash_share(F.col("doc_id"), 5) != 0))
    return label_languages(docs, model).select(
        "doc_id", (hash_share(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score", "spans")
