"""Mixing sources to target word counts with Pareto order samples.

Sources get target shares of all words by weight; a source is repeated at most
``max_repeats`` times, and what it can't take is dealt again to the others by weight.
Within a source a document's expected number of copies rises with the logarithm of
its length. Its whole part is taken for certain; the rest is the document's inclusion
probability for one more copy. Documents are ranked by random odds over inclusion odds
(Pareto order sampling) and taken in that order until the source's words are reached.
One last document, of the size nearest to the words still missing, closes the sample.

All that a source's sample needs is a few numbers: the factor of its expected copies,
the rank at which it is cut and the closing document. So documents are never shuffled
or sorted by source. Words are summed per cell of the rank, and only the cell in which
the target falls is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.llm.shared import WORD, documents, stored

CELLS = 4096
MAX_REPEATS = 3
SOURCE_WEIGHTS = (5, 2, 1)
SEED = 17


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from (source, source_size).

    ``weights`` repeat over the sources in code point order, null last. The targets
    together are all the sources' words, none above ``max_repeats`` times its source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*map(F.lit, weights))
    table = stored(sizes.withColumn("weight", F.get(listed, (F.row_number().over(order) - 1) % len(weights))),
                   "source-weights")
    top = F.col("source_size") * float(max_repeats)
    total = table.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:  # each turn finds further sources that are at their most, or is the last
        capped = top <= F.col("weight") * rate
        now, taken, rest = table.agg(F.count(F.when(capped, 1)), F.coalesce(F.sum(F.when(capped, top)), F.lit(0.0)),
                                     F.sum(F.when(~capped, F.col("weight")))).first()
        if now == full or not rest:
            break
        full, rate = now, (total - taken) / rest
    return table.select("source", "source_size", F.least(top, F.col("weight") * rate).alias("target"))


def _weight() -> Column:
    return F.floor(F.log2(F.col("size") + 2.0)).cast("double")


def _rank(max_repeats: int, seed: int) -> tuple[Column, Column]:
    """Certain copies and Pareto rank (0 to 1; null without a further copy) from doc_id, size and rate."""
    expected = F.least(F.lit(float(max_repeats)), _weight() * F.col("rate"))
    whole = F.floor(expected)
    chance = F.least(F.greatest(expected - whole, F.lit(1e-9)), F.lit(1 - 1e-9))
    u = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    odds = (u / (1 - u)) / (chance / (1 - chance))
    return whole, F.when(expected < max_repeats, odds / (1 + odds))


def sample_plan(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """What decides each document's copies: per source its target, rate, cut and closing document.

    ``docs`` has doc_id, source and size.
    """
    classes = docs.groupBy("source", _weight().alias("weight")).agg(F.sum("size").cast("double").alias("words"))
    classes = stored(classes, "length-classes")
    sizes = classes.groupBy("source").agg(F.sum("words").cast("long").alias("source_size"),
                                          F.collect_list(F.struct("weight", "words")).alias("classes"))
    targets = source_targets(sizes.drop("classes"), weights, max_repeats).withColumnRenamed("source", "s")
    most = F.lit(float(max_repeats))

    def words_at(rate: Column) -> Column:
        return F.aggregate("classes", F.lit(0.0),
                           lambda total, c: total + c["words"] * F.least(most, c["weight"] * rate))

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        short = words_at(middle) < F.col("target")
        return F.struct(F.when(short, middle).otherwise(span["low"]).alias("low"),
                        F.when(short, span["high"]).otherwise(middle).alias("high"))

    # The words taken rise with the rate, so halving its range 50 times finds it.
    span = F.aggregate(F.sequence(F.lit(1), F.lit(50)), F.struct(F.lit(0.0).alias("low"), most.alias("high")), halve)
    rates = sizes.drop("source_size").join(targets, F.col("source").eqNullSafe(F.col("s")))
    rates = stored(rates.select("s", "source_size", "target", span["high"].alias("rate")), "source-rates")

    whole, rank = _rank(max_repeats, seed)
    ranked = (docs.where("size > 0").join(rates, F.col("source").eqNullSafe(F.col("s")))
              .select("s", "doc_id", "size", "target", whole.alias("whole"), rank.alias("rank"))
              .withColumn("cell", F.floor(F.col("rank") * CELLS)))
    cells = ranked.groupBy("s", "cell").agg(
        F.sum(F.when(F.col("cell").isNotNull(), F.col("size")).otherwise(0)).alias("words"),
        F.sum(F.col("whole") * F.col("size")).alias("certain"), F.first("target").alias("target"))
    of_source = Window.partitionBy("s")
    before = of_source.orderBy(F.col("cell").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("room", F.col("target") - F.sum("certain").over(of_source)
                             - F.coalesce(F.sum("words").over(before), F.lit(0)))
    last = stored(cells.where("cell is not null and room >= 0").groupBy("s").agg(
        F.max("cell").alias("cell"), F.min_by("room", F.struct(-F.col("cell"))).alias("room")), "cut-cells")

    # In the cell of the cut, documents are taken in order while they fit.
    in_cell = ranked.join(last.select(F.col("s").alias("s2"), F.col("cell").alias("c2"), "room"),
                          F.col("s").eqNullSafe(F.col("s2")) & (F.col("cell") == F.col("c2")))
    run = Window.partitionBy("s", "cell").orderBy("rank", "doc_id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    fits = in_cell.withColumn("reached", F.sum("size").over(run)).where("reached <= room").groupBy("s").agg(
        F.max("rank").alias("cut"), F.max("reached").alias("reached"))
    cuts = last.join(fits.withColumnRenamed("s", "s2"), F.col("s").eqNullSafe(F.col("s2")), "left").select(
        "s", F.coalesce("cut", F.col("cell") / F.lit(float(CELLS))).alias("cut"),
        (F.col("room") - F.coalesce("reached", F.lit(0))).alias("gap"))
    cuts = stored(cuts, "cuts")
    off = F.abs(F.col("size") - F.col("gap"))
    closing = (ranked.join(cuts.withColumnRenamed("s", "s2"), F.col("s").eqNullSafe(F.col("s2")))
               .where(F.col("rank") > F.col("cut")).where(off < F.col("gap"))
               .groupBy("s").agg(F.min_by("doc_id", F.struct(off, "rank", "doc_id")).alias("closing")))
    plan = rates.join(cuts.withColumnRenamed("s", "s2"), F.col("s").eqNullSafe(F.col("s2")), "left").drop("s2")
    plan = plan.join(closing.withColumnRenamed("s", "s2"), F.col("s").eqNullSafe(F.col("s2")), "left").drop("s2")
    return stored(plan.drop("gap"), "sample-plan")


def with_copies(docs: DataFrame, plan: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``docs`` (with doc_id, source, size) with the plan's columns and the number of ``copies`` to take.

    Documents without words are taken once. The same rows give the same copies.
    """
    whole, rank = _rank(max_repeats, seed)
    further = (rank <= F.col("cut")) | (F.col("doc_id") == F.col("closing"))
    copies = F.when(F.col("size") == 0, 1).otherwise(whole + F.coalesce(further & rank.isNotNull(), F.lit(False)).cast("int"))
    return docs.join(plan, F.col("source").eqNullSafe(F.col("s")), "left").withColumn("copies", copies)


def mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """``docs`` as the mix takes them: a document appears once per copy, or not at all.

    Keeps all columns of ``docs``, whatever their names. Documents without words appear once,
    a null source is one source, and documents with the same id share their luck. An empty
    table gives no rows.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("row"))
    plan = sample_plan(stored(sized.drop("row"), "sizes"), weights)
    taken = with_copies(sized, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 over the sources takes of each document.

    Null texts have size 0; null sources form one source, last in order.
    """
    sizes = stored(documents(spark, sf_dir).select("doc_id", "source", word_count().alias("size")), "sizes")
    return with_copies(sizes, sample_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
