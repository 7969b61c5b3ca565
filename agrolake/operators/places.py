"""Nearest places on the globe.

Points are put on the unit sphere in three dimensions, where neither the 180th meridian nor
the poles are special, and filed in cubes of several sizes. A cube that has a place in or
beside it bounds how far the nearest one can be, and the cubes four times as large hold all
that is so near. Two equi-joins therefore find it, whatever the distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
# Cube sides are 2^-level of the Earth's radius: about 780 m at the finest level. From level -1 on, every cube
# lies beside every other one that holds points.
FINEST = 13
COARSEST = -1
# A place in a cube beside a point's own is at most twice the cube's diagonal away, less than four of its sides.
WIDER = 2


def distance_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance in whole metres."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = lambda x: F.pow(F.sin(x / 2), 2)
    chord = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(lon_b) - F.radians(lon_a))
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))).cast("long")


def on_globe(points: DataFrame) -> DataFrame:
    """Points whose longitude and latitude exist on the globe."""
    return points.filter(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))


def _cube(level: Column) -> list[Column]:
    lon, lat = F.radians("lon"), F.radians("lat")
    scale = F.pow(F.lit(2.0), level)
    return [F.floor(x * scale).alias(name) for name, x in (
        ("x", F.cos(lat) * F.cos(lon)), ("y", F.cos(lat) * F.sin(lon)), ("z", F.sin(lat)))]


def _beside(places: DataFrame, levels: Column, *keep: str) -> DataFrame:
    """Every place in its own cube and the 26 beside it, at each level."""
    filed = places.select("*", F.explode(levels).alias("level")).select("level", *keep, *_cube(F.col("level")))
    for axis in "xyz":
        filed = filed.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    return filed


def nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """(lon, lat, place_id, metres) of the nearest of ``places`` (place_id, lon, lat) to each distinct point.

    Distances are compared in whole metres; ties go to the smallest place_id. Without
    places there are no rows.
    """
    points, places = on_globe(points.select("lon", "lat")).distinct(), on_globe(places)
    cube = ["level", "x", "y", "z"]
    levels = F.sequence(F.lit(COARSEST), F.lit(FINEST))
    near = _beside(places, levels).distinct()
    at = points.select("lon", "lat", F.explode(levels).alias("level")).select("lon", "lat", "level", *_cube(F.col("level")))
    reach = at.join(near, cube, "left_semi").groupBy("lon", "lat").agg((F.max("level") - WIDER).alias("level"))
    searched = F.sequence(F.lit(COARSEST - WIDER), F.lit(FINEST - WIDER))
    candidates = _beside(places.withColumnsRenamed({"lon": "place_lon", "lat": "place_lat"}).withColumns(
        {"lon": F.col("place_lon"), "lat": F.col("place_lat")}), searched, "place_id", "place_lon", "place_lat")
    met = reach.select("lon", "lat", "level", *_cube(F.col("level"))).join(candidates, cube)
    metres = distance_m(F.col("lon"), F.col("lat"), F.col("place_lon"), F.col("place_lat"))
    return met.groupBy("lon", "lat").agg(F.min(F.struct(metres.alias("metres"), "place_id")).alias("best")).select(
        "lon", "lat", "best.place_id", "best.metres")


def nearest_meteo_location(fields: DataFrame, locations: DataFrame) -> DataFrame:
    """Each field's nearest weather location beside the one assigned to it.

    ``fields`` has field_id, meteo_location_id, lon and lat, ``locations`` meteo_location_id,
    lon and lat. Points outside the globe's degrees, and NULL ones, are unusable: such a field
    has no row, and the distance to such a location is NULL.
    """
    fields, places = on_globe(fields), on_globe(locations.withColumnRenamed("meteo_location_id", "place_id"))
    nearest = nearest_place(fields, places)
    known = places.groupBy("place_id").agg(F.min(F.struct("lon", "lat")).alias("at")).withColumnRenamed("place_id", "assigned")
    joined = fields.join(nearest, ["lon", "lat"]).join(known, F.col("meteo_location_id") == F.col("assigned"), "left")
    return joined.select(
        "field_id", F.col("place_id").alias("nearest_location_id"), F.col("metres").alias("nearest_m"),
        F.col("meteo_location_id").alias("assigned_location_id"),
        distance_m(F.col("lon"), F.col("lat"), F.col("at.lon"), F.col("at.lat")).alias("assigned_m"))
