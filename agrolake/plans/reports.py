"""Entry points over the landed tables of one folder: ``fn(spark, source_dir) -> DataFrame``.

Each reads the tables it needs from ``source_dir`` (``<name>.parquet``) with their
declared types and returns a lazy DataFrame. Jobs that must write tables do so in
a fresh folder under the cluster's shared checkpoint folder and return what they
wrote.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolake.functions.documents import WEATHER_MEASURES, parse_hours
from agrolake.functions.load_columns import load_id, loaded_at, wall_clock
from agrolake.functions.paths import rewrite_zone_path
from agrolake.functions.points import wkt_point
from agrolake.operators import (expectation, farm, loads, management_zones, moisture, places, scenes, soil, vegetation,
                                weather)
from agrolake.plans import catalog, runs, zone_jobs
from agrolake.sources import requests
from agrolake.sources import tables as T
from agrolake.sources.tables import read_source
from agrolake.sources.zones import Run, shared_folder, utc_now


def _src(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, n) for n in names]


def _lake(spark: SparkSession, label: str) -> zone_jobs.Lake:
    return zone_jobs.Lake(spark, shared_folder(spark, label))


# ---------------------------------------------------------------- weather

def hourly_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hour of every weather document, with its landing id (no load mark)."""
    (raw,) = _src(spark, source_dir, "meteo_data")
    return weather.hourly_weather(raw, keep=("meteo_landing_id",))


def hourly_weather_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One reading per location and hour, from the latest loaded document holding it."""
    return weather.latest_per_hour(hourly_rows(spark, source_dir))


def daily_agro_weather_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily soil moisture and temperature means per location from de-duplicated hours."""
    (raw,) = _src(spark, source_dir, "agro_meteo_data")
    hourly = weather.hourly_agro_weather(raw, keep=("meteo_landing_id",))
    return weather.daily_agro_summary(weather.latest_per_hour(hourly, weather.AGRO_MEASURES))


def daily_weather_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather per location from de-duplicated hourly readings."""
    return weather.daily_summary(hourly_weather_latest(spark, source_dir))


def field_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather per field through its assigned weather location."""
    (fields,) = _src(spark, source_dir, "farm_fields")
    return weather.field_daily_weather(fields, daily_weather_by_location(spark, source_dir))


def duplicate_weather_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location hours held more than once by the flattened weather table."""
    return weather.duplicate_hours(hourly_rows(spark, source_dir))


def weather_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of 2024-2025 on which a weather location has no hourly reading."""
    (locations,) = _src(spark, source_dir, "meteo_locations")
    return weather.coverage_gaps(locations, hourly_weather_latest(spark, source_dir))


def approx_hourly_temperature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate air-temperature quartiles per location and month."""
    return weather.temperature_quartiles(hourly_weather_latest(spark, source_dir))


def approx_distinct_weather_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and approximate distinct hours per location, over all documents."""
    return weather.approx_distinct_hours(hourly_rows(spark, source_dir))


def growing_degree_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly growing degree days (base 10 C) per weather location."""
    return weather.growing_degree_days(daily_weather_by_location(spark, source_dir))


def field_weather_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per field and day: mean air temperature against its location's same-month mean."""
    (fields,) = _src(spark, source_dir, "farm_fields")
    anomalies = weather.daily_temperature_anomalies(daily_weather_by_location(spark, source_dir))
    return weather.field_weather_anomalies(fields, anomalies)


# ---------------------------------------------------------------- farm reports

def field_task_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Task counts and quantities per field, season and operation."""
    (tasks,) = _src(spark, source_dir, "field_tasks")
    return farm.field_task_totals(tasks)


def crop_season_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tasks per crop and season with unknown and mismatched variety counts."""
    tasks, crops, varieties = _src(spark, source_dir, "field_tasks", "crops", "varieties")
    return farm.crop_season_inputs(tasks, crops, varieties)


def organization_field_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field count and area per organisation."""
    (fields,) = _src(spark, source_dir, "farm_fields")
    return farm.organization_field_area(fields)


def task_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tasks with a broken field, operation or variety reference, written as a quarantine table."""
    tasks, fields, ops, varieties = _src(spark, source_dir, "field_tasks", "farm_fields",
                                         "agrotechnical_operations", "varieties")
    problems = farm.task_reference_check(tasks, fields, ops, varieties)
    lake = _lake(spark, "task_reference_check")
    schema = T.schema("field_task_id bigint, missing_field boolean, missing_operation boolean, "
                      "missing_variety boolean, variety_crop_mismatch boolean")
    return lake.exploration.append("field_task_quarantine", problems, schema, Run().next_entry())


def weekly_task_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tasks and quantities per week and operation group."""
    tasks, ops = _src(spark, source_dir, "field_tasks", "agrotechnical_operations")
    return farm.weekly_task_workload(tasks, ops)


# ---------------------------------------------------------------- points and requests

def field_centroid_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each field's centroid as longitude and latitude, with acceptance."""
    (fields,) = _src(spark, source_dir, "farm_fields")
    return requests.field_points(fields)


def meteo_location_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each weather location's point as longitude and latitude, with acceptance."""
    (locations,) = _src(spark, source_dir, "meteo_locations")
    return requests.location_points(locations)


def soil_request_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One soil request per pending field with an accepted centroid."""
    (fields,) = _src(spark, source_dir, "farm_fields")
    return requests.soil_request_table(fields)


def enrichment_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities whose point text blocks a request, written beside the landed rows."""
    fields, locations = _src(spark, source_dir, "farm_fields", "meteo_locations")
    rejects = requests.enrichment_rejects(fields, locations)
    lake = _lake(spark, "enrichment_rejects")
    return lake.landing.append("enrichment_rejects", rejects, T.ENRICHMENT_REJECTS, Run().next_entry())


# ---------------------------------------------------------------- soil

def soil_layer_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per known property layer and depth entry of each soil document."""
    (responses,) = _src(spark, source_dir, "soil_responses")
    return soil.soil_layer_values(responses)


def soil_profiles(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Soil profiles of every field with documents, as a first load computes them."""
    (responses,) = _src(spark, source_dir, "soil_responses")
    return soil.soil_profile(soil.soil_layer_values(responses, keep=()), run_ts or utc_now())


def field_topsoil(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each field's 0-5 cm profile beside its name and area."""
    (fields,) = _src(spark, source_dir, "farm_fields")
    return soil.field_topsoil(fields, soil_profiles(spark, source_dir))


def upsert_soil_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all soil replies into an empty landing table, last reply per field winning."""
    (responses,) = _src(spark, source_dir, "soil_responses")
    lake = _lake(spark, "upsert_soil_landing")
    return zone_jobs.upsert_soil_landing(responses, lake.landing, Run())


def stage_soil_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the staging soil snapshot from a first profile load."""
    lake = _lake(spark, "stage_soil_data")
    run = Run()
    profile = lake.exploration.append("soil_data", soil_profiles(spark, source_dir, run.run_ts),
                                      T.SOIL_DATA, run.next_entry())
    spec = next(s for s in catalog.SNAPSHOTS if s.name == "soil_data")
    zone_jobs.full_refresh(profile, lake.staging, spec, run)
    return lake.staging.read("soil_data", T.SOIL_DATA)


def daily_replay_soil(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final profiles after replaying the daily landing, promotion, load and purge chain.

    Set-based equivalent of the day-by-day replay: a field's raw document is the
    last reply (by fetched_at, response_id) of the first date it was fetched,
    since later dates only reach landing and raw keeps the first document.
    """
    (responses,) = _src(spark, source_dir, "soil_responses")
    day = F.to_date("fetched_at")
    first_day = responses.groupBy("field_id").agg(F.min(day).alias("_first"))
    first = responses.join(first_day, "field_id").filter(day == F.col("_first"))
    docs = loads.last_per_key(first, ["field_id"], [F.col("fetched_at"), F.col("response_id")])
    return soil.soil_profile(soil.soil_layer_values(docs, keep=()), utc_now())


# ---------------------------------------------------------------- scenes and vegetation

def _scene_inputs(spark: SparkSession, source_dir: str):
    return _src(spark, source_dir, "satellite_metadata", "scene_tiles", "scene_sidecars")


def scene_time_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested acquisition interval of every sidecar."""
    (sidecars,) = _src(spark, source_dir, "scene_sidecars")
    return scenes.scene_time_ranges(sidecars)


def complete_scenes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each catalogue row has its image and sidecar."""
    return scenes.complete_scenes(*_scene_inputs(spark, source_dir))


def pixel_indices(spark: SparkSession, source_dir: str) -> DataFrame:
    """NDVI, SAVI and WDRVI of every pixel."""
    (tiles,) = _src(spark, source_dir, "scene_tiles")
    return vegetation.pixel_indices(tiles)


def scene_band_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid and no-data band values per image."""
    (tiles,) = _src(spark, source_dir, "scene_tiles")
    return vegetation.scene_band_counts(tiles)


def vegetation_indices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index statistics per catalogue row, loaded into an empty index table; rejects written too."""
    catalogue, tiles, sidecars = _scene_inputs(spark, source_dir)
    lake = _lake(spark, "vegetation_indices")
    rows, _ = zone_jobs.compute_vegetation_indices(catalogue, tiles, sidecars, lake.exploration, Run())
    return rows


def vegetation_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue rows that give no index row, with the reason."""
    catalogue, tiles, sidecars = _scene_inputs(spark, source_dir)
    checked = vegetation.scene_checks(catalogue, tiles, sidecars)
    rejects = checked.filter(F.col("reason").isNotNull()).select("sat_metadata_id", "field_id", "reason")
    lake = _lake(spark, "vegetation_rejects")
    schema = T.schema("sat_metadata_id bigint, field_id bigint, reason string")
    return lake.exploration.append("vegetation_rejects", rejects, schema, Run().next_entry())


def processed_scenes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct processed scenes with their statistics."""
    return vegetation.processed_scenes(*_scene_inputs(spark, source_dir))


def field_vegetation_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each field's scenes in time order with the NDVI change since the previous one."""
    return vegetation.field_vegetation_timeline(processed_scenes(spark, source_dir))


def latest_vegetation_per_field(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most recent usable vegetation statistics per field."""
    return vegetation.latest_vegetation_per_field(processed_scenes(spark, source_dir))


def field_ndvi_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly NDVI summary per field."""
    return vegetation.field_ndvi_monthly(processed_scenes(spark, source_dir))


def approx_field_ndvi_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate pixel NDVI quartiles per field and year."""
    catalogue, tiles, sidecars = _scene_inputs(spark, source_dir)
    return vegetation.field_ndvi_quartiles(vegetation.processed_scene_keys(catalogue, tiles, sidecars), tiles)


def scene_cloud_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-data share of every processed scene."""
    catalogue, tiles, sidecars = _scene_inputs(spark, source_dir)
    return vegetation.scene_cloud_share(vegetation.processed_scene_keys(catalogue, tiles, sidecars), tiles)


def rewrite_zone_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue paths pointed from the landing folder to the raw folder."""
    (catalogue,) = _src(spark, source_dir, "satellite_metadata")
    return catalogue.select("sat_metadata_id", rewrite_zone_path(F.col("image_path")).alias("image_path"),
                            rewrite_zone_path(F.col("response_meta_path")).alias("response_meta_path"))


def stamp_load_columns(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Catalogue rows with the load id and load time a database default would give."""
    (catalogue,) = _src(spark, source_dir, "satellite_metadata")
    ts = run_ts or utc_now()
    return catalogue.select("field_id", "image_path", "response_meta_path",
                            load_id(ts, F.col("field_id"), F.col("image_path")).alias("load_id"),
                            loaded_at(ts).alias("loaded_at"))


def archive_scene_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scene tiles copied into an empty raw image table under raw-zone paths."""
    (tiles,) = _src(spark, source_dir, "scene_tiles")
    lake = _lake(spark, "archive_scene_images")
    return zone_jobs.archive_scene_files(tiles, lake.raw, "scene_images", "image_path",
                                         T.RAW_SCENE_IMAGES, Run())


# ---------------------------------------------------------------- marks and staging

def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest created_on per timestamped table, with the defaults for an empty one."""
    parts = []
    for name in ("field_tasks", "meteo_data", "agro_meteo_data", "satellite_metadata"):
        df = read_source(spark, source_dir, name)
        parts.append(df.agg(F.max("created_on").alias("m")).select(F.lit(name).alias("table_name"), "m"))
    marks = parts[0]
    for p in parts[1:]:
        marks = marks.unionByName(p)
    return marks.select(
        "table_name",
        F.coalesce("m", wall_clock(loads.DEFAULT_MARK_TS)).alias("mark_ts"),
        F.coalesce(F.to_date("m"), F.lit(loads.DEFAULT_MARK_DATE)).alias("mark_date"),
    )


def _stage_snapshot(spark: SparkSession, source_dir: str, source: str, name: str) -> DataFrame:
    spec = next(s for s in catalog.SNAPSHOTS if s.name == name)
    lake = _lake(spark, f"stage_{name}")
    zone_jobs.full_refresh(read_source(spark, source_dir, source), lake.staging, spec, Run())
    return lake.staging.read(name, spec.schema)


def stage_crops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the staging crop snapshot."""
    return _stage_snapshot(spark, source_dir, "crops", "crops")


def stage_varieties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the staging variety snapshot."""
    return _stage_snapshot(spark, source_dir, "varieties", "varieties")


def stage_agrotechnical_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the staging operation snapshot."""
    return _stage_snapshot(spark, source_dir, "agrotechnical_operations", "agrotechnical_operations")


def stage_meteo_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the staging weather-location snapshot, without native geometry."""
    return _stage_snapshot(spark, source_dir, "meteo_locations", "meteo_locations")


# ---------------------------------------------------------------- seasons

def season_ndvi_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per field and season the scene with the highest mean NDVI, to compare crops' development across seasons."""
    (seasons,) = _src(spark, source_dir, "seasons")
    return vegetation.season_ndvi_peak(processed_scenes(spark, source_dir), seasons)


def expected_field_ndvi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scenes from 2025 on beside the NDVI that earlier scenes let expect of the field, so that poor growth stands out."""
    return expectation.expected_ndvi(processed_scenes(spark, source_dir), datetime(2025, 1, 1))


def task_quantity_per_hectare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applied quantity per hectare of treated fields, per crop, season and measurement unit."""
    return farm.task_quantity_per_hectare(*_src(spark, source_dir, "field_tasks", "farm_fields"))


def task_vegetation_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """NDVI of the field before and after every task, to judge the work's effect."""
    (tasks,) = _src(spark, source_dir, "field_tasks")
    return vegetation.task_vegetation_response(tasks, processed_scenes(spark, source_dir))


def field_soil_moisture_deficit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per field and month on which the soil is drier than the crop on it needs."""
    fields, tasks, raw, limits = _src(spark, source_dir, "farm_fields", "field_tasks", "agro_meteo_data",
                                      "crop_moisture_limits")
    hourly = weather.hourly_agro_weather(raw, keep=("meteo_landing_id",))
    return moisture.field_moisture_deficit(fields, tasks, weather.latest_per_hour(hourly, weather.AGRO_MEASURES), limits)


def field_season_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crop, work, weather, soil and vegetation of every field and season, written as one warehouse table."""
    fields, seasons, tasks = _src(spark, source_dir, "farm_fields", "seasons", "field_tasks")
    mart = farm.field_season_mart(fields, seasons, tasks, field_daily_weather(spark, source_dir),
                                  field_topsoil(spark, source_dir), processed_scenes(spark, source_dir))
    return _lake(spark, "field_season_mart").staging.replace("field_season_mart", mart, T.FIELD_SEASON_MART,
                                                             Run().next_entry())


def field_management_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low, middle and high vegetation zones of every field, for site-specific fertilising and sowing."""
    catalogue, tiles, sidecars = _scene_inputs(spark, source_dir)
    scene_keys = vegetation.processed_scene_keys(catalogue, tiles, sidecars)
    return management_zones.management_zones(management_zones.position_means(scene_keys, tiles))


def farm_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between the farm tables that name nothing, counted on freshly loaded replicas."""
    lake = _lake(spark, "farm_load_audit")
    runs.load_farm_replicas({name: read_source(spark, source_dir, name) for name in runs.FARM_TABLES}, lake.exploration, Run())
    return runs.audit_references(lake.exploration)


def nearest_meteo_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each field's nearest weather location beside its assigned one, to fill gaps and spot wrong assignments."""
    fields, locations = _src(spark, source_dir, "farm_fields", "meteo_locations")
    point = wkt_point(F.col("centroid_coordinates_wkt"))
    placed = fields.select("field_id", "meteo_location_id", point["lon"].alias("lon"), point["lat"].alias("lat"))
    return places.nearest_meteo_location(placed, requests.location_points(locations).drop("is_valid"))


# ---------------------------------------------------------------- replays

# Days replayed by the daily flattening replay, and its run clock.
REPLAY_FIRST_DAY = date(2024, 1, 1)
REPLAY_LAST_DAY = date(2026, 1, 31)
REPLAY_RUN_HOUR = 9


def daily_replay_hourly_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final hourly table after replaying the daily 09:00 flattening with its date mark.

    Set-based equivalent of running every day in order. A document is first seen
    by the run of day D0 (its date, or the next day if loaded at or after 09:00).
    That run's mark is the date of the latest load time seen by the previous
    day's run, so the document enters exactly when its date is after that mark;
    a document skipped once is skipped for good. Marks per day come from a
    running maximum over the (bounded) replay calendar, joined back by day.
    """
    (raw,) = _src(spark, source_dir, "meteo_data")
    cut = F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(REPLAY_RUN_HOUR))
    seen_day = F.when(F.col("created_on") < F.to_date("created_on").cast("timestamp_ntz") + cut,
                      F.to_date("created_on")).otherwise(F.date_add(F.to_date("created_on"), 1))
    rows = raw.withColumn("_d0", F.greatest(seen_day, F.lit(REPLAY_FIRST_DAY)))
    rows = rows.filter(F.col("_d0") <= F.lit(REPLAY_LAST_DAY))
    # Documents without hours never reach the table, so they set no mark.
    hours = parse_hours(F.col("meteo_data"), WEATHER_MEASURES).getField("hours")
    per_day = rows.filter(F.size(hours) > 0).groupBy("_d0").agg(F.max("created_on").alias("_latest"))
    calendar = per_day.select(F.col("_d0").alias("_day"), "_latest")
    w = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = calendar.select("_day", F.coalesce(F.to_date(F.max("_latest").over(w)),
                                               F.lit(loads.DEFAULT_MARK_DATE)).alias("_mark"))
    entered = rows.join(F.broadcast(marks), rows["_d0"] == marks["_day"]) \
        .filter(F.to_date("created_on") > F.col("_mark"))
    return weather.hourly_weather(entered.select(*T.METEO_DATA.fieldNames()))
