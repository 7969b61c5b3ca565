"""Declared schemas of the farm, weather, soil and scene tables, and typed readers.

Every table is read with the schema declared here, never inferred: the loading
jobs coerce their sources to these types so that a drifting source fails at the
read instead of silently changing a target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "float": FloatType(),
    "timestamp_ntz": TimestampNTZType(),
}


def column_type(name: str) -> DataType:
    """Type of a flat table column, from its SQL name (no session needed)."""
    name = name.strip()
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return DecimalType(int(precision), int(scale))
    if name.startswith("array<"):
        return ArrayType(column_type(name[len("array<"):-1]))
    return _SIMPLE_TYPES[name]


def schema(columns: str) -> StructType:
    """A flat table schema from ``"name type, name type, ..."``."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(columns + ","):
        depth += ch in "(<"
        depth -= ch in ")>"
        if ch == "," and depth == 0:
            name, _, type_name = columns[start:i].strip().partition(" ")
            fields.append(StructField(name, column_type(type_name)))
            start = i + 1
    return StructType(fields)


# Farm-management source tables, as the farm database holds them.
CROPS = schema("crop_id bigint, crop_name string")
VARIETIES = schema("variety_id bigint, crop_id bigint, variety_name string")
AGROTECHNICAL_OPERATIONS = schema(
    "agrotechnical_operation_id bigint, agrotechnical_operation_name string, "
    "agrotechnical_operation_group_id bigint"
)
METEO_LOCATIONS = schema(
    "meteo_location_id bigint, meteo_location_name string, "
    "meteo_coordinates_wkt string, meteo_coordinates string"
)
FARM_FIELDS = schema(
    "field_id bigint, agro_organization_id bigint, field_name string, area_ha decimal(11,2), "
    "field_polygon_wkt string, field_polygon string, centroid_coordinates_wkt string, "
    "centroid_coordinates string, meteo_location_id bigint, soil_grid_imported boolean"
)
FIELD_TASKS = schema(
    "field_task_id bigint, agrotechnical_operation_id bigint, agro_organization_id bigint, "
    "field_id bigint, crop_id bigint, variety_id bigint, production_type_id bigint, "
    "agent_id bigint, season_id bigint, due_date date, measurement_unit_id bigint, "
    "quantity_ha decimal(12,3), total_quantity decimal(12,3), created_on timestamp_ntz"
)

# Service replies and scene files as they land.
SOIL_RESPONSES = schema(
    "response_id bigint, field_id bigint, soil_grid_data string, fetched_at timestamp_ntz"
)
METEO_DATA = schema(
    "meteo_landing_id bigint, meteo_location_id bigint, meteo_data string, created_on timestamp_ntz"
)
AGRO_METEO_DATA = schema(
    "meteo_landing_id bigint, meteo_location_id bigint, agro_meteo_data string, "
    "created_on timestamp_ntz"
)
SATELLITE_METADATA = schema(
    "sat_metadata_id bigint, field_id bigint, image_path string, response_meta_path string, "
    "created_on timestamp_ntz"
)
SCENE_TILES = schema(
    "image_path string, tile_index int, tile_width int, tile_height int, "
    "b4 array<float>, b8 array<float>"
)
SCENE_SIDECARS = schema("meta_path string, content string")

# Landing and raw zone tables written by the promotion jobs.
LANDING_SOIL = schema("field_id bigint, soil_grid_data string")
RAW_SOIL = LANDING_SOIL
RAW_METEO = METEO_DATA
RAW_AGRO_METEO = AGRO_METEO_DATA
RAW_SCENE_IMAGES = schema(
    "path string, tile_index int, tile_width int, tile_height int, b4 array<float>, b8 array<float>"
)
RAW_SCENE_FILES = schema("path string, content string")

# Exploration tables.
SOIL_DATA = schema(
    "field_id bigint, soil_depth string, bdod decimal(5,2), clay decimal(5,2), "
    "silt decimal(5,2), sand decimal(5,2), nitrogen decimal(5,2), soc decimal(5,2), "
    "phh2o decimal(5,2), cec decimal(5,2), created_on timestamp_ntz"
)
HOURLY_METEO_DATA = schema(
    "meteo_location_id bigint, air_temperature decimal(18,6), humidity decimal(18,6), "
    "precipitation decimal(18,6), pressure decimal(18,6), meteo_time timestamp_ntz, "
    "created_on timestamp_ntz"
)
HOURLY_AGRO_METEO_DATA = schema(
    "meteo_location_id bigint, soil_moisture decimal(18,6), soil_moisture_10cm decimal(18,6), "
    "soil_temperature decimal(18,6), soil_temperature_10cm decimal(18,6), "
    "meteo_time timestamp_ntz, created_on timestamp_ntz"
)
VEGETATION_INDICES = schema(
    "vegetation_index_id bigint, field_id bigint, interval_from timestamp_ntz, "
    "interval_to timestamp_ntz, indices_ndvi_min double, indices_ndvi_max double, "
    "indices_ndvi_mean double, indices_ndvi_stdev double, indices_savi_min double, "
    "indices_savi_max double, indices_savi_mean double, indices_savi_stdev double, "
    "indices_wdrvi_min double, indices_wdrvi_max double, indices_wdrvi_mean double, "
    "indices_wdrvi_stdev double, sample_count bigint, no_data_count bigint, "
    "created_on timestamp_ntz"
)
VEGETATION_REJECTS = schema(
    "sat_metadata_id bigint, field_id bigint, image_path string, response_meta_path string, "
    "catalogue_created_on timestamp_ntz, reason string, created_on timestamp_ntz"
)
ENRICHMENT_REJECTS = schema("feed string, entity_id bigint, point_text string")

FARM_LOOKUPS = schema(
    "lookup_id bigint, agent_type_id bigint, agro_organization_id bigint, agrotechnical_operation_group_id bigint, "
    "measurement_unit_id bigint, production_type_id bigint, lookup_name string")
AGENTS = schema("agent_id bigint, agent_type_id bigint, agent_name string")
CROP_MOISTURE_LIMITS = schema("crop_id bigint, min_soil_moisture decimal(4,3)")
SEASONS = schema("season_id bigint, season int, season_label string")

# One row per field and season, for reports and models.
FIELD_SEASON_MART = schema(
    "field_id bigint, season_id bigint, field_name string, area_ha decimal(11,2), season int, task_count bigint, "
    "crop_id bigint, weather_days bigint, precipitation_sum double, air_temperature_avg double, clay decimal(5,2), "
    "phh2o decimal(5,2), scene_count bigint, ndvi_peak double")

SOURCE_SCHEMAS: dict[str, StructType] = {
    "crops": CROPS,
    "varieties": VARIETIES,
    "agrotechnical_operations": AGROTECHNICAL_OPERATIONS,
    "meteo_locations": METEO_LOCATIONS,
    "farm_fields": FARM_FIELDS,
    "field_tasks": FIELD_TASKS,
    "soil_responses": SOIL_RESPONSES,
    "meteo_data": METEO_DATA,
    "agro_meteo_data": AGRO_METEO_DATA,
    "satellite_metadata": SATELLITE_METADATA,
    "scene_tiles": SCENE_TILES,
    "scene_sidecars": SCENE_SIDECARS,
    "farm_lookups": FARM_LOOKUPS,
    "agents": AGENTS,
    "seasons": SEASONS,
    "crop_moisture_limits": CROP_MOISTURE_LIMITS,
}


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types.

    Casts run under the session's ANSI mode, so a value that does not fit fails
    the job rather than turning into NULL.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed source table (``<source_dir>/<name>.parquet``) with its declared types."""
    return conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"), SOURCE_SCHEMAS[name])


def empty(spark: SparkSession, target: StructType) -> DataFrame:
    """An empty frame with the given schema."""
    return spark.createDataFrame([], target)
