"""Phrases whose words stand together more often than chance, per language.

A phrase can only be frequent if every shorter phrase inside it is. Phrases are therefore
tallied by hash, longer ones only where their pairs of words may be frequent, and those
with a sufficient tally are candidates: all frequent phrases and some others. One stretch of
text spells out each of them. They are dealt into double-array tries of bounded size. Every
trie is broadcast, and all positions of a stretch of text walk it at the same time, one
word a step; counting the states they stand in gives the occurrences of every candidate,
and the counts of all stretches are summed.

Words are numbered by a 64-bit hash of language and word, so no dictionary travels. The
hash's seed is changed should a frequent word share its number with another word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from agrolake.llm.shared import documents, stored

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
# Bytes of text whose words are kept as one stretch; the memory of a task grows with it.
STRETCH = 1 << 22
# Candidates in one trie, which bounds what is broadcast at once.
TRIE_PHRASES = 1 << 19
# Size of the filters that tell frequent words and pairs from most others: 8 MB each.
FILTER_BITS = 1 << 26
# Phrases are tallied by hashes of this range before they are spelled out.
BUCKETS = 1 << 40
# Hashed phrases of all stretches that one group adds up, about.
PART = 1 << 20
# Rows of words among which a task drops repeated ones before it hands them on.
WORD_ROWS = 1 << 17
# Phrases whose counts travel together.
SLICE = 512
# Bits in one row of Spark's bitmap functions.
BITMAP_ROW = 32_768

# A-Z are lowered, what ends a piece becomes a full stop, and tabs become blanks.
FOLD = bytes.maketrans(bytes(range(65, 91)) + b",;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + b"." * 9 + b" ")
STRETCHES = "lang string, places binary, numbers binary, word string, number long, n long"


def _number_words(seed: int):
    schema = pa.schema([("lang", pa.string()), ("places", pa.binary()), ("numbers", pa.binary()),
                        ("word", pa.string()), ("number", pa.int64()), ("n", pa.int64())])

    def stretch(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        words = pc.split_pattern(pa.array([b".".join(texts).replace(b".", b" . ").decode()]), " ").flatten()
        words = words.filter(pc.not_equal(words, "")).dictionary_encode()
        places, known = words.indices.to_numpy(), words.dictionary.to_pylist()
        # Frequent words get small places, whose upper bytes are mostly zero and compress well side by side.
        counts = np.bincount(places, minlength=len(known))
        order = np.argsort(-counts, kind="stable")
        places, known, counts = np.argsort(order)[places], [known[i] for i in order], counts[order]
        prefix = lang.encode() + b"\0"
        numbers = np.array([0 if w == "." else xxh64_intdigest(prefix + w.encode(), seed) | 1 for w in known], np.uint64)
        numbers = numbers.view(np.int64)
        real = np.flatnonzero(numbers)
        size = len(real) + 1
        empty = [None] * len(real)
        planes = places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
        return pa.record_batch([
            pa.array([lang] * size), pa.array([planes, *empty], pa.binary()),
            pa.array([numbers.tobytes(), *empty], pa.binary()), pa.array([None, *(known[i] for i in real)], pa.string()),
            pa.array([None, *numbers[real].tolist()], pa.int64()), pa.array([None, *counts[real].tolist()], pa.int64())],
            schema=schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rest = (text.as_py() or "").encode().translate(FOLD)
                while rest:  # a long text is cut at a piece's end, if it has one
                    cut = len(rest) if len(rest) <= STRETCH else rest.rfind(b".", 0, STRETCH) + 1 or len(rest)
                    waiting.setdefault(lang, []).append(rest[:cut])
                    size[lang] = size.get(lang, 0) + cut
                    rest = rest[cut:]
                    if size[lang] >= STRETCH:
                        yield stretch(lang, waiting.pop(lang))
                        size[lang] = 0
        for lang, texts in waiting.items():
            yield stretch(lang, texts)
    return number


def frequent_filter(tallies: DataFrame) -> np.ndarray:
    """Bits set for the values of a table's ``bucket`` column; of fixed size.

    Values can share a bit, so the filter passes all that are in the table and few others.
    """
    bit = F.col("bucket").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = tallies.select(F.floor(bit / BITMAP_ROW).alias("row"), (bit % BITMAP_ROW).alias("bit")).groupBy("row").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.collect():  # at most FILTER_BITS / BITMAP_ROW rows
        found[row["row"] * BITMAP_ROW // 8:][:BITMAP_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return found


def _passes(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    at = buckets & (FILTER_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _joined(buckets: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Buckets of phrases that are one word longer."""
    mixed = buckets.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(31)) ^ numbers.view(np.uint64)) & np.uint64(BUCKETS - 1)).view(np.int64)


def _arrays(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and numbers of the stretches in a batch, most of whose rows hold none."""
    for row in np.flatnonzero(batch.column(0).is_valid()).tolist():
        planes = np.frombuffer(batch.column(0)[row].as_buffer(), np.uint8).reshape(4, -1)
        numbers = np.frombuffer(batch.column(1)[row].as_buffer(), np.int64)
        yield np.ascontiguousarray(planes.T).view("<i4").ravel(), numbers


def _possible(words: np.ndarray, filters: list[np.ndarray], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, positions, buckets) of the phrases whose words, and pairs if longer, pass the filters."""
    good = _passes(filters[0], words) & (words != 0)
    at = np.flatnonzero(good[:-1] & good[1:])
    pairs = _joined(words[at], words[at + 1])
    yield 2, at, pairs
    if longest > 2:
        real = _passes(filters[1], pairs)
        at, buckets = at[real], pairs[real]
        pair = np.zeros(len(words) + LONGEST, bool)
        pair[at] = True
        for length in range(3, longest + 1):
            inside = pair[at + length - 2]
            at, buckets = at[inside], buckets[inside]
            buckets = _joined(buckets, words[at + length - 1])
            yield length, at, buckets


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lower ``width`` bytes of numbers, first the lowest of all; upper ones are mostly zero and compress well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _values(planes: bytes, width: int) -> np.ndarray:
    found = np.zeros((len(planes) // width, 8), np.uint8)
    found[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, -1).T
    return found.view("<i8").ravel()


def _name(places: np.ndarray, numbers: np.ndarray) -> int:
    """A number for a stretch; equal stretches share it."""
    return xxh64_intdigest(numbers, xxh64_intdigest(places, 0)) >> 1


def frequent_buckets(stretches: DataFrame, filters: list[np.ndarray], lengths: range, least: int, parts: int) -> DataFrame:
    """Hashed phrases of ``lengths`` words whose tally, which other phrases can only raise, reaches ``least``.

    Columns: bucket, n (the tally) and owner, a hash of the bucket and one stretch that has it.
    A stretch sends its buckets in order, as steps from one to the next, in ``parts`` ranges (a power of two).
    """
    known = stretches.sparkSession.sparkContext.broadcast(filters)
    edges = np.arange(parts + 1) * (BUCKETS // parts)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, numbers in _arrays(batch):
                found = [b for length, _, b in _possible(numbers[places], known.value, lengths[-1]) if length in lengths]
                buckets, n = np.unique(np.concatenate(found), return_counts=True)
                cuts = np.searchsorted(buckets, edges)
                full = np.flatnonzero(np.diff(cuts))
                steps = np.diff(buckets, prepend=0)
                steps[cuts[full]] = buckets[cuts[full]]
                ranges = [slice(cuts[i], cuts[i + 1]) for i in full]
                yield pa.record_batch([
                    pa.array(full, pa.int64()), pa.array([_name(places, numbers)] * len(full), pa.int64()),
                    pa.array([_planes(steps[r], 5) for r in ranges], pa.binary()),
                    pa.array([_planes(n[r], 4) for r in ranges], pa.binary())], names=["part", "stretch", "steps", "counts"])

    def add(slices: pd.DataFrame) -> pd.DataFrame:
        buckets = np.concatenate([np.cumsum(_values(s, 5)) for s in slices["steps"]])
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        first = np.flatnonzero(np.diff(buckets, prepend=-1))
        n = np.add.reduceat(np.concatenate([_values(c, 4) for c in slices["counts"]])[order], first)
        first, n = first[n >= least], n[n >= least]
        ends = np.cumsum([len(c) // 4 for c in slices["counts"]])
        stretch = slices["stretch"].to_numpy()[np.searchsorted(ends, order[first], "right")]
        return pd.DataFrame({"bucket": buckets[first], "n": n, "owner": _joined(buckets[first], stretch)})

    return stretches.select("places", "numbers").mapInArrow(
        tally, "part long, stretch long, steps binary, counts binary").groupBy("part").applyInPandas(
        add, "bucket long, n long, owner long")


def proposals(stretches: DataFrame, filters: list[np.ndarray], chosen: list[np.ndarray],
              owners: list[np.ndarray] | None = None) -> DataFrame:
    """Phrases whose buckets pass ``chosen``, a filter for pairs and one for longer phrases.

    With ``owners``, filters of the same kind, only the stretch that owns a bucket spells out its phrases.
    """
    known = stretches.sparkSession.sparkContext.broadcast((filters, chosen, owners))

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, chosen, owners = known.value
        for batch in batches:
            for places, numbers in _arrays(batch):
                found, name = numbers[places], np.array([_name(places, numbers)])
                for length, at, buckets in _possible(found, filters, LONGEST):
                    real = _passes(chosen[length > 2], buckets)
                    at, buckets = at[real], buckets[real]
                    if owners:
                        at = at[_passes(owners[length > 2], _joined(buckets, name))]
                    phrases = np.unique(found[at[:, None] + np.arange(length)], axis=0)
                    ends = pa.array(np.arange(len(phrases) + 1) * length, pa.int32())
                    yield pa.record_batch([pa.ListArray.from_arrays(ends, pa.array(phrases.ravel()))], names=["phrase"])

    return stretches.select("places", "numbers").mapInArrow(propose, "phrase array<long>")


def frequent_phrases(stretches: DataFrame, least: int, words: np.ndarray, parts: int) -> DataFrame:
    """Phrases of two and more words that occur ``least`` times, with their counts, given the filter of frequent words.

    One stretch spells out the phrases of a bucket. Should it lack one of several phrases that share
    the bucket, their counts fall short of the tally, and all stretches spell out that bucket.
    """
    pairs = stored(frequent_buckets(stretches, [words], range(2, 3), least, parts), "frequent-pairs")
    filters = [words, frequent_filter(pairs)]
    longer = stored(frequent_buckets(stretches, filters, range(3, LONGEST + 1), least, parts), "frequent-buckets")
    owners = [frequent_filter(t.select(F.col("owner").alias("bucket"))) for t in (pairs, longer)]
    possible = stored(proposals(stretches, filters, [filters[1], frequent_filter(longer)], owners).distinct(),
                      "candidate-phrases")
    found = stored(occurrences(stretches, possible), "phrase-counts")

    short = []
    for tallied, mine in ((pairs, F.size("phrase") == 2), (longer, F.size("phrase") > 2)):
        spelled = found.where(mine).groupBy("bucket").agg(F.sum("n").alias("spelled"))
        short.append(tallied.join(spelled, "bucket", "left").where(F.col("n") - F.coalesce("spelled", F.lit(0)) >= least))
    missing = [frequent_filter(s) for s in short]
    if any(m.any() for m in missing):
        more = proposals(stretches, filters, missing).distinct().join(found, "phrase", "left_anti")
        found = found.unionByName(occurrences(stretches, stored(more, "further-phrases")))
    return found.where(F.col("n") >= least).select("phrase", "n")


class Trie:
    """Double-array trie of phrases: from state s, word w leads to base[s] + w if check there names s."""

    def __init__(self, phrases: list[list[int]]):
        table = np.zeros((len(phrases), LONGEST), np.int64)
        for row, phrase in zip(table, phrases):
            row[:len(phrase)] = phrase
        self.words = np.setdiff1d(table, [0])
        letters = np.where(table != 0, np.searchsorted(self.words, table) + 1, 0)
        width = len(self.words) + 1
        node, parents, edges, nodes = np.zeros(len(table), np.int64), [], [], 1
        for level in range(LONGEST):
            on = letters[:, level] > 0
            steps, which = np.unique(node[on] * width + letters[on, level], return_inverse=True)
            node[on] = nodes + which
            parents.append(steps // width)
            edges.append(steps % width)
            nodes += len(steps)
        slot, base = self._place(np.concatenate(parents), np.concatenate(edges), nodes, width)
        self.base = np.zeros(slot.max() + 1, np.int64)
        self.base[slot] = base
        self.check = np.full(len(self.base), -1, np.int64)
        self.check[slot[1:]] = slot[np.concatenate(parents)]
        self.phrases, self.ends = table, slot[node]

    @staticmethod
    def _place(parent: np.ndarray, letter: np.ndarray, nodes: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """A state for every node and a base for its children, so that no two nodes share a state."""
        slot, base = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        used = np.zeros(2 * (nodes + width) + 512, bool)
        used[0] = True
        starts = np.searchsorted(parent, np.arange(nodes + 1))
        children = np.diff(starts)
        low = 0
        for n in sorted(np.flatnonzero(children > 1).tolist(), key=lambda n: -children[n]):
            mine, at = letter[starts[n]:starts[n + 1]], low
            while True:
                if at + 256 + width > len(used):
                    used = np.append(used, np.zeros(len(used), bool))
                taken = used[at + np.arange(256)[:, None] + mine].any(1)
                if not taken.all():
                    break
                at += 256
            low = max(low, at - 4096)
            base[n] = at + int(taken.argmin())
            slot[starts[n] + 1:starts[n + 1] + 1] = base[n] + mine
            used[base[n] + mine] = True
        single = np.flatnonzero(children == 1)
        free = np.flatnonzero(~np.append(used, np.zeros(len(single), bool)))[:len(single)]
        base[single] = free - letter[starts[single]]
        slot[starts[single] + 1] = free
        return slot, base

    def count(self, places: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Occurrences of every phrase in a stretch, all of whose positions walk the trie together."""
        found = np.minimum(np.searchsorted(self.words, numbers), len(self.words) - 1)
        letters = np.where(self.words[found] == numbers, found + 1, 0).astype(np.int32)[places]
        at = np.flatnonzero(letters)
        state = np.zeros(len(at), np.int64)
        totals = np.zeros(len(self.base), np.int64)
        for level in range(LONGEST):
            inside = at + level < len(letters)
            at, state = at[inside], state[inside]
            letter = letters[at + level]
            following = self.base[state] + letter
            real = (letter > 0) & (following >= 0) & (following < len(self.base))
            at, state, following = at[real], state[real], following[real]
            real = self.check[following] == state
            at, state = at[real], following[real]
            totals += np.bincount(state, minlength=len(totals))
        return totals[self.ends]


def _buckets(phrases: np.ndarray) -> np.ndarray:
    """Buckets of a table of phrases that are filled up with zeros."""
    found = phrases[:, 0].copy()
    for words in phrases.T[1:]:
        found = np.where(words != 0, _joined(found, words.copy()), found)
    return found


def _trie_counts(stretches: DataFrame, phrases: list[list[int]]) -> DataFrame:
    trie = stretches.sparkSession.sparkContext.broadcast(Trie(phrases))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(trie.value.phrases), np.int64)
        for batch in batches:
            for arrays in _arrays(batch):
                total += trie.value.count(*arrays)
        starts = [n for n in range(0, len(total), SLICE) if total[n:n + SLICE].any()]
        parts = [total[n:n + SLICE].tobytes() for n in starts]
        yield pa.record_batch([pa.array(starts, pa.int64()), pa.array(parts, pa.binary())], names=["start", "counts"])

    def add(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in counts["counts"])
        phrases = trie.value.phrases[key[0]:key[0] + SLICE]
        return pd.DataFrame({"phrase": [p[p != 0] for p in phrases], "bucket": _buckets(phrases), "n": total})

    return stretches.select("places", "numbers").mapInArrow(count, "start long, counts binary").groupBy(
        "start").applyInPandas(add, "phrase array<long>, bucket long, n long")


def occurrences(stretches: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often every phrase of a table occurs, counted by tries of about ``TRIE_PHRASES`` phrases at most."""
    shards = -(-phrases.count() // TRIE_PHRASES)
    dealt = phrases.withColumn("shard", F.pmod(F.xxhash64("phrase"), F.lit(max(shards, 1))))
    none = F.lit(0).cast("long")
    found = [phrases.select("phrase", none.alias("bucket"), none.alias("n")).limit(0)]
    for shard in range(shards):
        part = [r["phrase"] for r in dealt.where(F.col("shard") == shard).collect()]  # bounded by the shard's size
        if part:
            found.append(_trie_counts(stretches, part))
    return reduce(DataFrame.unionByName, found)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words of every language that stand together most.

    Columns: lang, rank, phrase, a (its count), l and r (the counts of its two parts at the
    weakest cut), n (words of the language) and score, the whole part of 1000*a*n/(l*r).
    Phrases that occur only inside one longer frequent phrase are left out. A null text is
    empty and a null language is ``und``; repeated rows count as often as they occur. Texts
    without words and empty tables give no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text"))
    seed = 0
    while True:
        numbered = stored(texts.mapInArrow(_number_words(seed), STRETCHES), "numbered-words")
        counted = numbered.where("word is not null")
        # The rows of words stay between the stretches: Arrow batches are cut by rows, and would else hold
        # all stretches of a task at once.
        stretches = numbered.select("places", "numbers")
        single = stored(counted.groupBy(F.col("number").alias("bucket")).agg(F.sum("n").alias("n")).where(
            F.col("n") >= least), "frequent-words")
        size = counted.agg(F.sum("n")).first()[0] or 0
        parts = 1 << max(6, (size // PART).bit_length())
        several = stored(frequent_phrases(stretches, least, frequent_filter(single), parts), "frequent-phrases")
        inside = several.select(F.explode("phrase").alias("bucket")).distinct().join(single, "bucket")
        words = stored(_spelled(counted, frequent_filter(inside)).join(
            inside.withColumnRenamed("bucket", "number"), "number"), "spelled-words")
        if words.groupBy("number").count().where("count > 1").isEmpty():
            break
        seed += 1
    phrases = several.unionByName(words.select(F.array("number").alias("phrase"), "n"))
    return _ranked(phrases, words, counted.groupBy("lang").agg(F.sum("n").alias("n")), top)


def _distinct(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    return rows.group_by(rows.column_names, use_threads=False).aggregate([]).to_batches()


def _spelled(words: DataFrame, known: np.ndarray) -> DataFrame:
    """Distinct (lang, word, number) of the words that pass a filter."""
    bits = words.sparkSession.sparkContext.broadcast(known)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:  # the stretches of a task share most of these words
            waiting.append(batch.filter(pa.array(_passes(bits.value, batch.column("number").to_numpy()))))
            size += len(waiting[-1])
            if size >= WORD_ROWS:
                yield from _distinct(waiting)
                waiting, size = [], 0
        if waiting:
            yield from _distinct(waiting)

    return words.select("lang", "word", "number").mapInArrow(choose, "lang string, word string, number long").distinct()


def _ranked(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    size = F.size("phrase")
    several = phrases.where(size > 1)
    cuts = several.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("phrase", F.lit(1), F.col("k"))).withColumn(
        "rest", F.slice("phrase", F.col("k") + 1, size))
    cuts = cuts.join(phrases.select(F.col("phrase").alias("first"), F.col("n").alias("l")), "first").join(
        phrases.select(F.col("phrase").alias("rest"), F.col("n").alias("r")), "rest")

    spelled = several.select("phrase", F.posexplode("phrase").alias("at", "number")).join(words.drop("n"), "number")
    spelled = spelled.groupBy("phrase").agg(F.first("lang").alias("lang"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("words"))
    scored = cuts.join(spelled, "phrase").join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(19,0))) div "
                   "(cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = scored.groupBy("phrase", "lang", "words", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Every shorter phrase inside a longer one, with the longer one's count.
    starts = F.explode(F.sequence(F.lit(1), size - 1)).alias("start")
    inside = several.where(size > 2).select("phrase", "n", starts)
    inside = inside.select("phrase", "n", "start", F.explode(F.sequence(
        F.lit(2), F.least(size - 1, size - F.col("start") + 1))).alias("length"))
    inside = inside.groupBy(F.slice("phrase", F.col("start"), F.col("length")).alias("phrase")).agg(
        F.max("n").alias("within"))
    own = scored.join(inside, "phrase", "left").where("within is null or within < a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "words")
    return own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("words").alias("phrase"), "a", "cut.l", "cut.r", "n",
        "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, from those that occur at least 100 times."""
    return collocations(documents(spark, sf_dir))
