"""Zones of low, middle and high vegetation inside each field.

Every position of a field gets the mean of its values over all scenes. The means of a
field are counted in a histogram of very narrow bins, whose number is bounded however large
the field is, and the best split into three zones is found on it: one where every mean lies
nearest to the mean of its own zone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.functions.indices import ndvi
from agrolake.operators.vegetation import pixels
from agrolake.sources.zones import stored

# Bins per unit of NDVI: a mean is at most 1.2e-7 from any other in its bin.
BINS = 1 << 23
# Means closer than this are the same value and never parted.
SAME = 1e-9
# Cuts that are compared exhaustively before the best of them is refined.
FIRST_CUTS = 512


def position_means(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Mean NDVI of every position (tile_index, pixel_index) of a field over its scenes; only values from -1 to 1 count."""
    matched = tiles.select("image_path", "tile_index", "b4", "b8").join(scenes.select("field_id", "image_path"), "image_path")
    values = pixels(matched, "field_id", "tile_index").select(
        "field_id", "tile_index", "pixel_index", ndvi(F.col("b4"), F.col("b8")).alias("ndvi"))
    return values.filter(F.col("ndvi").between(-1, 1)).groupBy("field_id", "tile_index", "pixel_index").agg(
        F.avg("ndvi").alias("ndvi_mean"))


def best_cuts(low: np.ndarray, high: np.ndarray, total: np.ndarray, count: np.ndarray) -> list[int]:
    """Where to cut sorted bins into up to three zones: the first bin of the second zone and of the third."""
    cuts = np.flatnonzero(low[1:] - high[:-1] >= SAME) + 1
    if len(cuts) < 3:
        return cuts.tolist()
    sums, counts = np.r_[0, np.cumsum(total)], np.r_[0, np.cumsum(count)]
    # The smallest spread inside the zones is where the squared sums by count are largest.
    some = cuts[np.unique(np.linspace(0, len(cuts) - 1, FIRST_CUTS).astype(int))]
    middle = counts[some][None, :] - counts[some][:, None]
    inner = np.where(middle > 0, (sums[some][None, :] - sums[some][:, None]) ** 2 / np.maximum(middle, 1), -np.inf)
    gain = (sums[some] ** 2 / counts[some])[:, None] + inner + ((sums[-1] - sums[some]) ** 2 / (counts[-1] - counts[some]))[None, :]
    first, second = some[list(np.unravel_index(gain.argmax(), gain.shape))]
    while True:
        edges = np.array([0, first, second, len(low)])
        means = np.diff(sums[edges]) / np.diff(counts[edges])
        # Each cut moves to the gap nearest to the middle between two zones' means.
        between = (means[:-1] + means[1:]) / 2
        at = np.searchsorted((high[cuts - 1] + low[cuts]) / 2, between)
        moved = []
        for i, t in zip(at, between):
            near = cuts[max(i - 1, 0):i + 1]
            moved.append(int(min(near, key=lambda c: max(high[c - 1] - t, t - low[c]))))
        if moved == [first, second] or moved[0] >= moved[1]:
            return [int(first), int(second)]
        first, second = moved


def _zone_starts(histogram: pd.DataFrame) -> pd.DataFrame:
    bins = histogram.sort_values("bin")
    cuts = best_cuts(*(bins[c].to_numpy() for c in ("low", "high", "total", "count")))
    starts = [int(bins["bin"].iloc[c]) for c in cuts] + [None] * (2 - len(cuts))
    return pd.DataFrame({"field_id": bins["field_id"].iloc[:1], "second": pd.array(starts[:1], "Int64"),
                         "third": pd.array(starts[1:], "Int64")})


def management_zones(means: DataFrame) -> DataFrame:
    """``means`` (field_id, tile_index, pixel_index, ndvi_mean) with the zone of each position, 1 being the lowest.

    A field with fewer than three different means gets one zone for each.
    """
    means = stored(means, "position-means")
    place: Column = F.floor((F.col("ndvi_mean") + 1) * BINS).alias("bin")
    histogram = means.groupBy("field_id", place).agg(
        F.min("ndvi_mean").alias("low"), F.max("ndvi_mean").alias("high"), F.sum("ndvi_mean").alias("total"), F.count("*").alias("count"))
    starts = stored(histogram.groupBy("field_id").applyInPandas(_zone_starts, "field_id long, second long, third long"), "zone-starts")
    reached = lambda start: F.coalesce((place >= F.col(start)).cast("int"), F.lit(0))
    starts = starts.withColumnRenamed("field_id", "zoned")
    return means.join(starts, F.col("field_id").eqNullSafe(F.col("zoned"))).select(
        *means.columns, (1 + reached("second") + reached("third")).alias("zone"))
