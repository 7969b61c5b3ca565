"""What NDVI to expect of a field on a date, learned from its and other fields' past scenes.

The expectation is a yearly curve shared by all fields plus a field's own offset from it.
Both come from sums that Spark forms over all past scenes. Only those sums, one row of
them, reach the driver.
"""

from __future__ import annotations

from datetime import datetime
from math import pi

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.functions.load_columns import wall_clock
from agrolake.operators.vegetation import finite_ndvi
from agrolake.sources.zones import stored

# Waves per year that the curve is made of.
WAVES = 2


def _season(time: str) -> list[Column]:
    """One, and the sine and cosine of each wave at a date."""
    turn = F.dayofyear(time) * (2 * pi / 365.25)
    return [F.lit(1.0)] + [f(turn * wave) for wave in range(1, WAVES + 1) for f in (F.sin, F.cos)]


def yearly_curve(past: DataFrame) -> list[float]:
    """Least-squares weights of the season terms; with few scenes the curve stays close to their mean."""
    terms = _season("interval_to")
    size = len(terms)
    sums = past.agg(*[F.sum(a * b) for a in terms for b in [*terms, F.col("ndvi_mean")]]).first()
    table = np.array(sums, float).reshape(size, size + 1)
    return np.linalg.solve(table[:, :-1] + np.diag([0.0] + [1.0] * (size - 1)), table[:, -1]).tolist()


def field_offsets(past: DataFrame, curve: Column) -> DataFrame:
    """(field_id, offset): a field's mean distance from the curve, drawn towards zero.

    The fewer scenes a field has, and the less fields differ beyond what single scenes of one
    field do, the closer to zero.
    """
    gap = F.col("ndvi_mean") - curve
    fields = past.groupBy("field_id").agg(F.count("*").alias("n"), F.avg(gap).alias("mean"), F.var_pop(gap).alias("spread"))
    total = fields.agg(F.count("*").alias("fields"), F.sum("n").alias("scenes"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                       F.sum(F.col("n") * F.col("spread")).alias("within"),
                       F.sum(F.col("n") * F.pow("mean", F.lit(2))).alias("between")).first()
    noise = total["within"] / max(total["scenes"] - total["fields"], 1)
    left = total["scenes"] - total["squares"] / total["scenes"]
    differing = max(total["between"] - (total["fields"] - 1) * noise, 0) / left if left else 0.0
    weight = F.col("n") * differing / (F.col("n") * differing + noise) if differing and noise else F.lit(float(differing > 0))
    return fields.select("field_id", (F.col("mean") * weight).alias("offset"))


def expected_ndvi(scenes: DataFrame, since: datetime) -> DataFrame:
    """Every usable scene from ``since`` on beside the NDVI that earlier scenes let expect.

    A field without earlier scenes gets the common curve. Without any earlier scene the
    expectation is NULL.
    """
    usable = stored(finite_ndvi(scenes).select("field_id", "image_path", "interval_to",
                                               F.col("indices_ndvi_mean").alias("ndvi_mean")), "usable-scenes")
    past, later = (usable.filter(side) for side in (F.col("interval_to") < wall_clock(since),
                                                    F.col("interval_to") >= wall_clock(since)))
    if past.isEmpty():
        expected = later.withColumn("ndvi_expected", F.lit(None).cast("double"))
    else:
        curve = sum((term * weight for term, weight in zip(_season("interval_to"), yearly_curve(past))), F.lit(0.0))
        value = curve + F.coalesce("offset", F.lit(0.0))
        expected = later.join(field_offsets(past, curve), "field_id", "left").withColumn(
            "ndvi_expected", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))
    return expected.select("field_id", "image_path", "interval_to", "ndvi_mean", "ndvi_expected",
                           (F.col("ndvi_mean") - F.col("ndvi_expected")).alias("ndvi_gap"))
