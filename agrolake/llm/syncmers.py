"""Document fingerprints from closed syncmers.

A substring of ``SPAN`` code points starts at each word, and in scripts written without
spaces at each character. A run of ``STEP + 1`` such substrings is a closed syncmer if the one with the
smallest hash is its first or its last. That depends on the run alone and on nothing around
it, so equal passages have equal syncmers wherever they stand, which makes them anchors for
matching positions. The fingerprint of a text is its ``KEPT`` smallest syncmer codes; the share
of codes that two fingerprints have in common estimates how much of their texts is alike.

Everything is built from column functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.shared import bound, documents, stored

SPAN = 12
STEP = 3
# Where substrings start: at the first letter or digit of a word, or at any character of these scripts.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
SUBSTRINGS = r"(?s)(?:(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])|(?=%s))(?=(.{1,%d}))" % (UNSPACED, SPAN)
KEPT = 64
# Documents that find their successor in one group, and the fewest groups that large tables have.
GROUP_ROWS = 32_768
GROUPS = 256


def syncmers(text: Column) -> Column:
    """Code of the syncmer at each substring of a text, null where none starts; a text of too few is one code."""
    hashes = F.transform(F.regexp_extract_all(text, F.lit(SUBSTRINGS), F.lit(1)), lambda s: F.xxhash64(s))

    def at_edge(all_: Column) -> Column:
        def code(first: Column, i: Column) -> Column:
            others = [F.get(all_, i + n) for n in range(1, STEP + 1)]
            last, inner = others[-1], others[:-1]
            opens, closes = first <= last, last <= first
            for other in inner:
                opens, closes = opens & (first <= other), closes & (last <= other)
            return F.when(opens | closes, first.bitwiseXOR(F.shiftright(last, 1)))
        whole = F.when(F.length(text) > 0, F.array(F.xxhash64(text))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(all_) > STEP, F.transform(all_, code)).otherwise(whole)

    return bound(hashes, at_edge)


def fingerprint(text: Column) -> Column:
    """The ``KEPT`` smallest distinct syncmer codes of a text, in order; none for an empty text."""
    return F.slice(F.sort_array(F.array_distinct(F.array_compact(syncmers(text)))), 1, KEPT)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common syncmers of two texts, from their fingerprints; 1 for two empty ones."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    common = F.size(F.array_intersect(F.array_intersect(a, b), smallest))
    return F.when(F.size(smallest) == 0, 1.0).otherwise(common / F.greatest(F.size(smallest), F.lit(1)))


def printed(codes: Column) -> Column:
    return F.array_join(F.transform(codes, lambda c: F.hex(c)), "")


def with_next(docs: DataFrame, **added: Column) -> DataFrame:
    """``docs`` and ``added`` columns with ``next``, a struct of all of them in the following row by descending doc_id.

    The last row is followed by the first, null ids come last and repeated ids are ordered
    by a hash of their text. Rows are grouped by ranges of the id that hold about equally
    many, and the first row of each range also joins the range before it, so one shuffle
    places every text next to its successor.
    """
    columns = docs.columns
    n = docs.count()
    groups = max(1, min(GROUPS, n // 64))
    edges = docs.agg(F.percentile_approx("doc_id", [i / groups for i in range(groups)], 10_000)).first()[0] or [0]
    edges = sorted(set(edges))
    parts = max(1, n // groups // GROUP_ROWS)
    listed = F.array(*[F.lit(e) for e in edges])
    upper = F.array(*[F.lit(e) for e in [*edges[1:], (1 << 63) - 1]])
    at = F.greatest(F.size(F.filter(listed, lambda e: e <= F.col("doc_id"))) - 1, F.lit(0))
    low, high = F.get(listed, at).cast("double"), F.get(upper, at).cast("double")
    inside = F.floor((F.col("doc_id") - low) / F.greatest(high - low, F.lit(1.0)) * parts)
    group = F.coalesce(at * parts + F.least(F.greatest(inside, F.lit(0)), F.lit(parts - 1)), F.lit(-1)).cast("long")
    keyed = docs.withColumn("_tie", F.xxhash64("text")).withColumn("_group", group)

    heads = keyed.groupBy("_group").agg(F.max(F.struct("doc_id", "_tie")).alias("head"))
    order = Window.orderBy(F.desc("_group"))  # one row per range
    to = F.coalesce(F.lag("_group").over(order), F.min("_group").over(Window.partitionBy()))
    heads = stored(heads.select(F.col("head.doc_id").alias("_id"), F.col("head._tie").alias("_t"), to.alias("_to")),
                   "range-heads")
    guests = keyed.join(heads, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_tie") == F.col("_t")))
    guests = guests.withColumn("_group", F.col("_to")).select(*columns, "_tie", "_group", F.lit(True).alias("_guest"))
    within = Window.partitionBy("_group").orderBy("_guest", F.col("doc_id").desc_nulls_last(), F.desc("_tie"))
    both = keyed.withColumn("_guest", F.lit(False)).unionByName(guests).withColumns(added)
    columns = [*columns, *added]
    return both.withColumn("next", F.lead(F.struct(*columns)).over(within)).where(~F.col("_guest")).select(*columns, "next")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts before and after an edit, and their likeness to the edit and to the next text.

    The edit replaces the last third of a text by the beginning of the next document's, in
    descending doc_id. Null texts are empty ones; repeated rows each get a row.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    # Two steps, so that the edited text is built once.
    edited = with_next(docs, codes=fingerprint(F.col("text"))).select("doc_id", size.cast("long").alias("n_chars"), "codes", F.col("next.codes").alias(
        "next_codes"), F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next.text", F.lit(1), cut)).alias("edited"))
    edited = edited.withColumn("edited_codes", fingerprint(F.col("edited")))
    return edited.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        printed(F.col("codes")).alias("fingerprint"), printed(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next_codes")).alias("near_next"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Syncmer fingerprints of every document and of its edited text."""
    return edited_fingerprints(documents(spark, sf_dir))
