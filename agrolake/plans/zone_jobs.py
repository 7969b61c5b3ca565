"""Jobs that move data between zones: replicate, land, promote, flatten, stage, purge.

Each job reads its target through the zone (only entries older than the one it
writes), computes its increment with DataFrame operators and writes one entry.
The only values brought to the driver are marks, emptiness checks and row counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from agrolake.functions.load_columns import load_id, loaded_at, wall_clock
from agrolake.functions.paths import rewrite_zone_path
from agrolake.operators import loads, scenes, soil, vegetation, weather
from agrolake.plans.catalog import Increment, Replica, Snapshot
from agrolake.sources import enrich, requests
from agrolake.sources import tables as T
from agrolake.sources.keyed import KeyedTable
from agrolake.sources.tables import conform
from agrolake.sources.zones import Run, Zone, stored

REPLIES = T.schema("entity_id bigint, payload string, error string")

# Mark of an index table that holds no row yet: the earliest timestamp.
EARLIEST = datetime(1, 1, 1)


@dataclass
class Lake:
    """The four zones of the data lake under one root folder."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.landing = Zone(self.spark, f"{self.root}/landing")
        self.raw = Zone(self.spark, f"{self.root}/raw")
        self.exploration = Zone(self.spark, f"{self.root}/exploration")
        self.staging = Zone(self.spark, f"{self.root}/staging")


# ---------------------------------------------------------------- replicas

def replicate(source: DataFrame, zone: Zone, spec: Replica, run: Run) -> DataFrame:
    """Append source rows whose key the replica lacks; returns the appended rows.

    The anti join moves key columns only (see ``new_rows_by_keys``).
    """
    entry = run.next_entry()
    target = zone.read(spec.name, spec.schema, before=entry)
    new = loads.new_rows_by_keys(conform(source, spec.schema), target, [spec.key])
    return zone.append(spec.name, new, spec.schema, entry)


# ---------------------------------------------------------------- staging

def full_refresh(source: DataFrame, zone: Zone, spec: Snapshot, run: Run) -> bool:
    """Replace the staging snapshot unless the source is empty.

    The new snapshot is written completely before readers switch to it; an empty
    source keeps the old one, and an unreadable source raises.
    """
    entry = run.next_entry()
    rows = conform(source, spec.schema)
    if rows.isEmpty():
        return False
    zone.replace(spec.name, rows, spec.schema, entry)
    return True


def stage_increment(source: DataFrame, zone: Zone, spec: Increment, run: Run) -> DataFrame:
    """Append source rows created after the staging table's latest created_on.

    The mark is read from the staging table itself (1970-01-01 when empty); a
    failure to read it fails the job. An empty increment writes nothing.
    """
    entry = run.next_entry()
    mark = loads.high_water_mark(zone.read(spec.name, spec.schema, before=entry))
    rows = conform(loads.after_timestamp(source, mark), spec.schema)
    if rows.isEmpty():
        return rows
    return zone.append(spec.name, rows, spec.schema, entry)


# ---------------------------------------------------------------- landing

def upsert_soil_landing(responses: DataFrame, zone: Zone, run: Run) -> DataFrame:
    """Land soil replies; a later reply for a field replaces the earlier payload.

    Within the batch, the last reply by (fetched_at, response_id) wins; against
    the landing table, the batch wins. Returns the new landing table.
    """
    entry = run.next_entry()
    current = zone.read("soil_data", T.LANDING_SOIL, before=entry)
    latest = loads.last_per_key(responses, ["field_id"], [F.col("fetched_at"), F.col("response_id")])
    state = loads.upsert_by_key(current, latest.select("field_id", "soil_grid_data"), ["field_id"])
    return zone.replace("soil_data", state, T.LANDING_SOIL, entry)


def land_replies(replies: DataFrame, zone: Zone, name: str, doc_col: str, run: Run) -> DataFrame:
    """Append weather replies with a stamped landing id and load time."""
    entry = run.next_entry()
    schema = T.RAW_METEO if doc_col == "meteo_data" else T.RAW_AGRO_METEO
    rows = replies.select(
        load_id(run.run_ts, F.col("meteo_location_id")).alias("meteo_landing_id"),
        "meteo_location_id", F.col("payload").alias(doc_col), loaded_at(run.run_ts).alias("created_on"))
    return zone.append(name, rows, schema, entry)


def fetch_and_land(points: DataFrame, transport, id_col: str, zone: Zone, name: str, doc_col: str,
                   run: Run, concurrency: int = 8) -> tuple[DataFrame, DataFrame]:
    """Call a service for every request row and land the replies.

    Replies are written once (a service must not be called again by a second
    action); successes are then appended to the landing table with a stamped
    landing id and load time, and failures to ``<name>_rejects``. One failed
    point never stops the others. Returns (landed, rejected).
    """
    replies = zone.append(f"{name}_replies", enrich.enrich_points(points, transport, id_col, concurrency),
                          REPLIES, run.next_entry())
    ok, failed = enrich.split_replies(replies)
    landed = land_replies(ok.withColumnRenamed("entity_id", id_col), zone, name, doc_col, run)
    rejected = zone.append(f"{name}_rejects", failed, REPLIES, run.next_entry())
    return landed, rejected


def mark_soil_fields(fields: DataFrame, succeeded: DataFrame, zone: Zone, run: Run) -> DataFrame:
    """Rewrite the zone's fields table with pending fields whose soil reply landed marked imported."""
    entry = run.next_entry()
    return zone.replace("farm_fields", loads.mark_imported(fields, succeeded), T.FARM_FIELDS, entry)


def fields_to_date(source: DataFrame, zone: Zone, before: str | None = None) -> DataFrame:
    """The farm's fields with the soil flags that earlier rounds set in the zone's fields table."""
    imported = zone.read("farm_fields", T.FARM_FIELDS, before=before).filter("soil_grid_imported").select("field_id")
    return loads.mark_imported(source, imported)


def fetch_soil(source: DataFrame, ask: Callable[[DataFrame], DataFrame], zone: Zone,
               run: Run) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ask the soil service for every pending field once, land its replies and flag the landed fields.

    ``ask`` turns the request table into replies (entity_id, payload, error), as
    ``enrich_points`` does with a transport. Failures go to ``soil_rejects`` and leave
    their field pending. Returns (landing table, replies, fields table).
    """
    entry = run.next_entry()
    fields = fields_to_date(source, zone, before=entry)  # a rerun asks for its own fields again
    points = requests.soil_request_table(fields).dropDuplicates(["field_id"])
    replies = zone.append("soil_replies", ask(points), REPLIES, entry)
    good, failed = enrich.split_replies(replies)
    zone.append("soil_rejects", failed, REPLIES, run.next_entry())
    fetched = good.select(F.col("entity_id").alias("field_id"), F.col("payload").alias("soil_grid_data"),
                          loaded_at(run.run_ts).alias("fetched_at"), F.lit(0).alias("response_id"))
    landing = upsert_soil_landing(fetched, zone, run)
    return landing, replies, mark_soil_fields(fields, fetched.select("field_id"), zone, run)


def soil_round(source: DataFrame, ask: Callable[[DataFrame], DataFrame], lake: Lake, run: Run) -> DataFrame:
    """One soil round from requests to profiles; returns what became of each field pending at its start.

    ``outcome`` is landed, failed (asked for again next round) or bad_point (its
    centroid text gives no point, so it is never requested).
    """
    pending = stored(requests.pending_fields(fields_to_date(source, lake.landing)).select("field_id").distinct(),
                     "pending-fields")
    landing, replies, fields = fetch_soil(source, ask, lake.landing, run)
    promote(landing, lake.raw, "soil_data", ["field_id"], T.RAW_SOIL, run)
    profiles = load_soil_profile(lake.raw.read("soil_data", T.RAW_SOIL), lake.exploration, run)
    outcome = F.when(F.col("error").isNull(), "landed").otherwise("failed").alias("outcome")
    again = requests.soil_request_table(fields).select("field_id", F.lit(True).alias("again")).distinct()
    return (pending.join(replies.select(F.col("entity_id").alias("field_id"), outcome), "field_id", "left")
            .join(fields.groupBy("field_id").agg(F.bool_and("soil_grid_imported").alias("flag")), "field_id", "left")
            .join(profiles.groupBy("field_id").agg(F.count("*").alias("rows")), "field_id", "left")
            .join(again, "field_id", "left")
            .select("field_id", F.coalesce("outcome", F.lit("bad_point")).alias("outcome"),
                    F.col("flag").alias("soil_grid_imported"), F.coalesce("rows", F.lit(0)).alias("profile_rows"),
                    F.coalesce("again", F.lit(False)).alias("requested_next")))


def purge(zone: Zone, name: str, schema: StructType, run: Run) -> DataFrame:
    """Empty a landing table, keeping its schema (an empty snapshot)."""
    return zone.replace(name, T.empty(zone.spark, schema), schema, run.next_entry())


# ---------------------------------------------------------------- raw zone

def promote(landing: DataFrame, zone: Zone, name: str, keys: list[str], schema: StructType,
            run: Run, stamp_load_time: bool = False) -> DataFrame:
    """Append landed rows whose key the raw table lacks; returns the appended rows.

    A key repeated inside the batch is appended once per occurrence. With
    ``stamp_load_time`` every appended row gets this run's single load time.
    """
    entry = run.next_entry()
    target = zone.read(name, schema, before=entry)
    new = loads.insert_if_absent(landing, target, keys)
    if stamp_load_time:
        new = new.withColumn("created_on", loaded_at(run.run_ts))
    return zone.append(name, new, schema, entry)


def promote_scene_catalogue(landing: DataFrame, zone: Zone, run: Run) -> DataFrame:
    """Append landed scenes to the raw catalogue with raw-zone paths, once per scene."""
    entry = run.next_entry()
    target = zone.read("satellite_metadata", T.SATELLITE_METADATA, before=entry)
    new = scenes.promote_catalogue(landing, target, run.run_ts)
    return zone.append("satellite_metadata", new, T.SATELLITE_METADATA, entry)


def archive_scene_files(landing: DataFrame, zone: Zone, name: str, path_col: str,
                        schema: StructType, run: Run) -> DataFrame:
    """Copy landed scene files to the raw file table under raw-zone paths; returns the table after the copy.

    A file whose content differs from the archived one replaces it with all its tiles. Files
    that landed before and did not change are not written again, and the others stay where
    they are. Archived content is compared by stored hashes, never read.
    """
    start = run.next_entry()
    archive = KeyedTable(zone, name, StructType([*schema.fields, StructField("digest", LongType())]), "path")
    content = scenes.tile_digest() if "b4" in schema.fieldNames() else F.xxhash64("content")
    landed = conform(landing.withColumn("path", rewrite_zone_path(F.col(path_col))), schema).withColumn("digest", content)
    changed = stored(scenes.file_digests(landed, "path").join(
        scenes.file_digests(archive.read(start), "path"), ["path", "digest", "parts"], "left_anti").select("path"), "changed-files")
    archive.put(landed.join(changed, "path", "left_semi"), run)
    return archive.read().drop("digest")


# ---------------------------------------------------------------- exploration

def load_hourly(raw: DataFrame, zone: Zone, name: str, run: Run, granularity: str = "date") -> DataFrame:
    """Flatten raw documents loaded after the target's last load mark; append them.

    With the default ``date`` granularity the mark is the calendar date of the
    latest created_on in the target (2000-01-01 when empty), so a document
    loaded later on the mark's date is skipped for good. ``timestamp``
    granularity compares with the latest created_on itself and picks such
    same-day reloads up. Repeated documents and hours are kept.
    """
    entry = run.next_entry()
    agro = name == "hourly_agro_meteo_data"
    schema = T.HOURLY_AGRO_METEO_DATA if agro else T.HOURLY_METEO_DATA
    target = zone.read(name, schema, before=entry)
    if granularity == "date":
        fresh = loads.after_date(raw, loads.mark_date(target))
    elif granularity == "timestamp":
        fresh = loads.after_timestamp(raw, loads.high_water_mark(target))
    else:
        raise ValueError(f"unknown mark granularity: {granularity}")
    rows = weather.hourly_agro_weather(fresh) if agro else weather.hourly_weather(fresh)
    return zone.append(name, rows, schema, entry)


def backfill_hourly(raw: DataFrame, zone: Zone, name: str, run: Run) -> DataFrame:
    """Append the hours of every raw document that never entered the hourly table.

    The date mark skips a document loaded later on the day of the last load, for good. What
    entered is told by the table itself: its rows carry the location and load time of their
    document, and documents that share both were taken or skipped together. A second run
    appends nothing.
    """
    entry = run.next_entry()
    agro = name == "hourly_agro_meteo_data"
    schema = T.HOURLY_AGRO_METEO_DATA if agro else T.HOURLY_METEO_DATA
    entered = zone.read(name, schema, before=entry).select(
        F.col("meteo_location_id").alias("location"), F.col("created_on").alias("loaded")).distinct()
    skipped = raw.join(entered, raw["meteo_location_id"].eqNullSafe(entered["location"])
                       & raw["created_on"].eqNullSafe(entered["loaded"]), "left_anti")
    rows = weather.hourly_agro_weather(skipped) if agro else weather.hourly_weather(skipped)
    return zone.append(name, rows, schema, entry)


def land_weather_documents(documents: DataFrame, lake: Lake, run: Run) -> DataFrame:
    """Append weather documents to the landing table as they came."""
    return lake.landing.append("meteo_data", documents, T.RAW_METEO, run.next_entry())


def move_weather(lake: Lake, run: Run, staging: Increment) -> dict[str, int]:
    """Take all landed weather documents to raw, hourly and staging tables, then purge landing; rows per step.

    The tables last between runs. What an earlier run landed before it broke off is promoted
    with the rest, and landing is purged only after that. A run broken off later is
    continued too: each step finds what its own target table lacks.
    """
    landed = lake.landing.read("meteo_data", T.RAW_METEO, before=run.next_entry())
    promoted = promote(landed, lake.raw, "meteo_data", ["meteo_landing_id", "meteo_location_id"], T.RAW_METEO, run, True)
    hourly = load_hourly(lake.raw.read("meteo_data", T.RAW_METEO), lake.exploration, "hourly_meteo_data", run)
    staged = stage_increment(lake.exploration.read("hourly_meteo_data", T.HOURLY_METEO_DATA), lake.staging, staging, run)
    done = {"promote": promoted.count(), "flatten": hourly.count(), "stage": staged.count()}
    purge(lake.landing, "meteo_data", T.RAW_METEO, run)
    return done


def load_soil_profile(raw: DataFrame, zone: Zone, run: Run) -> DataFrame:
    """Append soil profiles for fields the profile table does not hold yet."""
    entry = run.next_entry()
    loaded = zone.read("soil_data", T.SOIL_DATA, before=entry).select("field_id")
    docs = loads.insert_if_absent(raw.select("field_id", "soil_grid_data"), loaded, ["field_id"])
    profile = soil.soil_profile(soil.soil_layer_values(docs, keep=()), run.run_ts)
    return zone.append("soil_data", profile, T.SOIL_DATA, entry)


def publish_catalogue(raw: DataFrame, zone: Zone, run: Run) -> DataFrame:
    """Append raw catalogue rows whose sat_metadata_id is new, created_on kept."""
    entry = run.next_entry()
    target = zone.read("satellite_metadata", T.SATELLITE_METADATA, before=entry)
    new = loads.insert_if_absent(raw, target, ["sat_metadata_id"])
    return zone.append("satellite_metadata", new, T.SATELLITE_METADATA, entry)


def compute_vegetation_indices(catalogue: DataFrame, tiles: DataFrame, sidecars: DataFrame,
                               zone: Zone, run: Run) -> tuple[DataFrame, DataFrame]:
    """Index rows for catalogue rows loaded after the latest processing time and for those rejected before.

    A file can arrive after a run has missed it, so the rejects table is the list of scenes
    still to be done: each run takes them up again and leaves there what it can't process.
    Rows and rejects are each written once per run; the run time is both the
    processing time of the new rows and the clock compared with load times.
    The per-row checks (small: one row per picked catalogue row) are
    materialised once and feed both writes; on an incremental run, tiles are
    narrowed to the images to process (a first run processes every catalogued
    image anyway).
    """
    entry = run.next_entry()
    index = zone.read("vegetation_indices", T.VEGETATION_INDICES, before=entry)
    mark = loads.high_water_mark(index, default=EARLIEST)
    waiting = zone.read("vegetation_rejects", T.VEGETATION_REJECTS, before=entry).drop("created_on").withColumnRenamed(
        "catalogue_created_on", "created_on")
    # While nothing was indexed, the catalogue itself still gives the rejected rows.
    waiting = waiting.filter(F.col("created_on") <= wall_clock(mark)).select(*scenes.CATALOGUE_COLUMNS)
    picked = scenes.unprocessed_scenes(catalogue, mark).unionByName(waiting)
    checked = stored(vegetation.scene_checks(picked, tiles, sidecars), "scene-checks")
    wanted = checked.filter(F.col("reason").isNull()).select("image_path").distinct()
    if mark != EARLIEST:
        tiles = tiles.join(wanted, "image_path", "left_semi")
    rows, rejects = vegetation.vegetation_indices(picked, tiles, sidecars, run.run_ts, checked=checked)
    written = zone.append("vegetation_indices", rows, T.VEGETATION_INDICES, entry)
    rejected = zone.replace("vegetation_rejects", rejects, T.VEGETATION_REJECTS, run.next_entry())
    return written, rejected
