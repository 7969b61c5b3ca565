"""Soil profiles from soil-service documents."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.functions.documents import SOIL_PROPERTIES, parse_soil
from agrolake.functions.load_columns import local_load_time

# Divisor turning each property's mapped units into its target units.
SOIL_DIVISORS = {
    "bdod": 100,
    "nitrogen": 100,
    "clay": 10,
    "silt": 10,
    "sand": 10,
    "soc": 10,
    "phh2o": 10,
    "cec": 10,
}
# Column order of the soil profile table.
PROFILE_COLUMNS = ["bdod", "clay", "silt", "sand", "nitrogen", "soc", "phh2o", "cec"]
MEAN_TYPE = "decimal(18,6)"


def soil_layer_values(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per known property layer and depth entry of each document.

    Layers named other than the eight known properties are skipped (names are
    case-sensitive); a layer listed twice gives rows for both; any depth label
    passes. mean_value is the raw, unscaled mean (NULL when missing or null).
    """
    doc = parse_soil(F.col("soil_grid_data"))
    layers = responses.select(*keep, "field_id",
                              F.explode(doc.getField("properties").getField("layers")).alias("layer"))
    layers = layers.filter(F.col("layer.name").isin(SOIL_PROPERTIES))
    depths = layers.select(*keep, "field_id", F.col("layer.name").alias("property_name"),
                           F.explode("layer.depths").alias("depth"))
    return depths.select(
        *keep,
        "field_id",
        "property_name",
        F.col("depth.label").alias("soil_depth"),
        F.col("depth.values.mean").cast(MEAN_TYPE).alias("mean_value"),
    )


def scale_soil_unit(value, prop: str):
    """Mapped units to target units, rounded half away from zero to 2 places.

    Multiplying by the exact decimal reciprocal keeps the arithmetic exact; the
    cast rounds half up and fails on overflow under ANSI mode.
    """
    factor = F.lit(Decimal(1) / Decimal(SOIL_DIVISORS[prop]))
    return (value * factor).cast("decimal(5,2)")


def soil_profile(entries: DataFrame, run_ts: datetime) -> DataFrame:
    """Wide profile per (field, depth): the largest mean per property, scaled.

    One pass of conditional aggregates (a single shuffle, unlike ``pivot``); a
    property without a non-NULL mean is NULL. created_on is the run time on the
    soil load clock.
    """
    aggs = [F.max(F.when(F.col("property_name") == p, F.col("mean_value"))).alias(p)
            for p in PROFILE_COLUMNS]
    wide = entries.groupBy("field_id", "soil_depth").agg(*aggs)
    return wide.select(
        "field_id", "soil_depth",
        *[scale_soil_unit(F.col(p), p).alias(p) for p in PROFILE_COLUMNS],
        local_load_time(run_ts).alias("created_on"),
    )


def field_topsoil(fields: DataFrame, profile: DataFrame, depth: str = "0-5cm") -> DataFrame:
    """Each field's topsoil profile beside its name and area."""
    top = profile.filter(F.col("soil_depth") == depth).select(
        "field_id", "clay", "sand", "silt", "phh2o", "soc")
    return fields.select("field_id", "field_name", "area_ha").join(top, "field_id", "inner")
