"""Dialogues rendered from the side of each participant.

A dialogue between several speakers teaches a model to speak as any of them. For every
participant it is rendered once with that speaker's turns as the assistant's and all
others' as those of users with names; the mask marks the text the model should learn,
which is the assistant's alone. System turns keep their role and are never learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Turns rendered into one row; a longer dialogue has several, so that its length is no limit.
SECTION_TURNS = 256
SYSTEM = "system"
UNNAMED = "unknown"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, speaker, section, text, mask) from turns (conv_id, turn, role, text).

    ``mask`` lists the (start, end) code points of ``text`` to learn. Sections hold the
    turns numbered 0 to 255, 256 to 511 and so on; turns without a number come last, in
    section null. Turns without a role are spoken by ``unknown``, a null text is empty and
    exact repeats of a turn count once. A dialogue of system turns alone has no row.
    """
    turns = turns.select("conv_id", F.floor(F.col("turn") / SECTION_TURNS).alias("section"), "turn",
                         F.coalesce("role", F.lit(UNNAMED)).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    speakers = turns.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    said = F.array_sort(F.array_distinct(F.collect_list(F.struct("turn", "role", "text"))))
    sections = turns.groupBy("conv_id", "section").agg(said.alias("turns")).withColumnRenamed("conv_id", "conv")
    seen = speakers.join(sections, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")

    def parts(turn: Column) -> Column:
        role = turn["role"]
        head = F.when(role == SYSTEM, "<|system|>\n").when(role == F.col("speaker"), "<|assistant|>\n").otherwise(
            F.concat(F.lit("<|user name="), role, F.lit("|>\n")))
        return F.struct(head.alias("head"), F.concat(turn["text"], F.lit("<|end|>")).alias("body"),
                        ((role == F.col("speaker")) & (role != SYSTEM)).alias("learned"))

    rendered = seen.withColumn("parts", F.transform("turns", parts))
    nothing = F.array().cast("array<struct<start:int,end:int>>")

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["head"])
        end = start + F.length(part["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(part["learned"], F.concat(done["mask"], span)).otherwise(
            done["mask"]).alias("mask"))

    mask = F.aggregate("parts", F.struct(F.lit(0).alias("at"), nothing.alias("mask")), place, lambda done: done["mask"])
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "\n")
    return rendered.select("conv_id", "speaker", "section", text.alias("text"), mask.alias("mask"))


def rotated_dialogues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
