"""Request tables for the soil, weather and soil-weather services.

One row per entity whose point parses; the service key never enters a column
(it is handed to the transport in ``agrolake.sources.enrich``). Entities whose
point text blocks a request are listed by ``enrichment_rejects``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.functions.documents import SOIL_DEPTHS, SOIL_PROPERTIES, WEATHER_SOURCE
from agrolake.functions.load_columns import request_window
from agrolake.functions.points import wkt_point

# Measures requested from the weather service, in request order.
WEATHER_PARAMS = "airTemperature,pressure,humidity,precipitation"
# Measures requested from the soil-weather service, in request order.
AGRO_WEATHER_PARAMS = "soilMoisture,soilMoisture10cm,soilTemperature,soilTemperature10cm"
# Statistic requested from the soil service.
SOIL_VALUE_STAT = "mean"
# Parameters of the services and the request columns they are taken from.
SOIL_PARAMETERS = {"lon": "lon", "lat": "lat", "property": "properties", "depth": "depths", "value": "value_stat"}
WEATHER_PARAMETERS = {name: name for name in ("lat", "lng", "params", "start", "end", "source")}


def pending_fields(fields: DataFrame) -> DataFrame:
    """Fields whose soil data was not fetched yet (flag false; NULL is not pending)."""
    return fields.filter(F.col("soil_grid_imported") == F.lit(False))


def field_points(fields: DataFrame) -> DataFrame:
    p = wkt_point(F.col("centroid_coordinates_wkt"))
    return fields.select("field_id", p.getField("lon").alias("lon"), p.getField("lat").alias("lat"),
                         p.getField("is_valid").alias("is_valid"))


def location_points(locations: DataFrame) -> DataFrame:
    p = wkt_point(F.col("meteo_coordinates_wkt"))
    return locations.select("meteo_location_id", p.getField("lon").alias("lon"),
                            p.getField("lat").alias("lat"), p.getField("is_valid").alias("is_valid"))


def soil_request_table(fields: DataFrame, depths: list[str] | None = None) -> DataFrame:
    """One soil request per pending field with an accepted centroid."""
    pts = field_points(pending_fields(fields)).filter("is_valid")
    return pts.select(
        "field_id", "lon", "lat",
        F.array(*[F.lit(p) for p in SOIL_PROPERTIES]).alias("properties"),
        F.array(*[F.lit(d) for d in (depths or SOIL_DEPTHS)]).alias("depths"),
        F.lit(SOIL_VALUE_STAT).alias("value_stat"),
    )


def _point_requests(locations: DataFrame, params: str, run_date: date, days: int) -> DataFrame:
    start, end = request_window(run_date, days)
    pts = location_points(locations).filter("is_valid")
    return pts.select(
        "meteo_location_id", F.col("lat"), F.col("lon").alias("lng"),
        F.lit(params).alias("params"), F.lit(start).alias("start"), F.lit(end).alias("end"),
        F.lit(WEATHER_SOURCE).alias("source"),
    )


def weather_request_table(locations: DataFrame, run_date: date, days: int = 1) -> DataFrame:
    """One weather request per location with an accepted point, for the window ending on run_date."""
    return _point_requests(locations, WEATHER_PARAMS, run_date, days)


def agro_weather_request_table(locations: DataFrame, run_date: date, days: int = 1) -> DataFrame:
    """One soil-weather request per location with an accepted point."""
    return _point_requests(locations, AGRO_WEATHER_PARAMS, run_date, days)


def enrichment_rejects(fields: DataFrame, locations: DataFrame) -> DataFrame:
    """Entities whose point text blocks a request, per feed, with the text as stored.

    A bad weather location appears once per weather feed.
    """
    soil = pending_fields(fields).select(
        F.lit("soil").alias("feed"), F.col("field_id").alias("entity_id"),
        F.col("centroid_coordinates_wkt").alias("point_text"))
    loc = locations.select(F.col("meteo_location_id").alias("entity_id"),
                           F.col("meteo_coordinates_wkt").alias("point_text"))
    weather = loc.select(F.explode(F.array(F.lit("weather"), F.lit("agro_weather"))).alias("feed"),
                         "entity_id", "point_text")
    both = soil.unionByName(weather)
    return both.filter(~wkt_point(F.col("point_text")).getField("is_valid"))
