"""Scheduled entry points: the nightly farm replicas, the daily zone run, warehouse
staging and the satellite chain, each running its jobs one after another in clock
order. Any scheduler can call them; each returns a small report of rows written
per step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.plans import catalog, zone_jobs
from agrolake.plans.zone_jobs import Lake
from agrolake.sources import requests
from agrolake.sources import tables as T
from agrolake.sources.archive import archived_reply, with_archive
from agrolake.sources.enrich import Transport, enrich_points
from agrolake.sources.tables import read_source
from agrolake.sources.zones import Run, Zone, shared_folder

REPORT_SCHEMA = "step string, table_name string, rows bigint"


def _report(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def replicate_farm_database(sources: dict[str, DataFrame], zone: Zone, run: Run,
                            specs: list[catalog.Replica] | None = None) -> list[tuple[str, int]]:
    """Load every replica in order; returns (table, appended rows) per table.

    A failing table raises and stops the run; tables loaded before it keep
    their rows (each load is its own committed entry).
    """
    appended = []
    for spec in specs or catalog.FARM_REPLICAS:
        written = zone_jobs.replicate(sources[spec.source], zone, spec, run)
        appended.append((spec.source, written.count()))
    return appended


def dimension_sources(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven further farm dimensions: agents and seasons as they are, the others out of the shared lookup table.

    A lookup row belongs to the dimension whose id it fills; of a repeated id the row
    with the smallest lookup_id counts.
    """
    found = {name: src[name] for name in catalog.OWN_TABLES}
    for name, key, label in catalog.OTHER_DIMENSIONS:
        if name not in found:
            found[name] = src["farm_lookups"].filter(F.col(key).isNotNull()).groupBy(key).agg(
                F.min(F.struct("lookup_id", "lookup_name")).getField("lookup_name").alias(label))
    return found


FARM_TABLES = ["field_tasks", "farm_fields", "varieties", "agrotechnical_operations", "agents", "crops",
               "meteo_locations", "seasons", "farm_lookups"]


def load_farm_replicas(src: dict[str, DataFrame], zone: Zone, run: Run) -> list[tuple[str, int]]:
    """Load all thirteen replicas, what others refer to first: dimensions, then fields, field tasks last."""
    specs = catalog.OTHER_REPLICAS + catalog.FARM_REPLICAS
    return replicate_farm_database(src | dimension_sources(src), zone, run, specs)


def audit_references(zone: Zone) -> DataFrame:
    """Per reference between the replicas: rows, NULL ids, and rows and distinct ids that name nothing.

    Columns: table_name, column_name, row_count, null_count, orphan_count, orphan_ids. Ids are
    counted before they are looked up, so a frequent one is a single row by then.
    """
    specs = {spec.key: spec for spec in catalog.OTHER_REPLICAS + catalog.FARM_REPLICAS}
    audits = []
    for spec in specs.values():
        for column in spec.schema.fieldNames():
            if column == spec.key or column not in specs:
                continue
            named = specs[column]
            ids = zone.read(spec.name, spec.schema).groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n"))
            known = zone.read(named.name, named.schema).select(F.col(column).alias("id")).distinct().withColumn("known", F.lit(True))
            orphan = F.col("id").isNotNull() & F.col("known").isNull()
            total = lambda of: F.coalesce(F.sum(of), F.lit(0)).cast("long")
            audits.append(ids.join(known, "id", "left").agg(
                total("n").alias("row_count"), total(F.when(F.col("id").isNull(), F.col("n"))).alias("null_count"),
                total(F.when(orphan, F.col("n"))).alias("orphan_count"), F.count_if(orphan).alias("orphan_ids")).select(
                F.lit(spec.source).alias("table_name"), F.lit(column).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, audits)


def farm_to_staging(lake: Lake, run: Run) -> list[tuple[str, str, int]]:
    """Thirteen snapshots by full refresh, then four increments by mark, one by one."""
    done = []
    for spec in catalog.SNAPSHOTS:
        replica = next((r for r in catalog.FARM_REPLICAS + catalog.OTHER_REPLICAS if r.name == spec.name), None)
        source_schema = replica.schema if replica else T.SOIL_DATA
        source = lake.exploration.read(spec.name, source_schema)
        replaced = zone_jobs.full_refresh(source, lake.staging, spec, run)
        rows = lake.staging.read(spec.name, spec.schema).count() if replaced else 0
        done.append(("stage_snapshot", spec.name, rows))
    for spec in catalog.INCREMENTS:
        source = lake.exploration.read(spec.name, spec.schema)
        done.append(("stage_increment", spec.name,
                     zone_jobs.stage_increment(source, lake.staging, spec, run).count()))
    return done


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, source_dir, name) for name in T.SOURCE_SCHEMAS}


def load_scenes(src: dict[str, DataFrame], lake: Lake, run: Run) -> list[tuple[str, str, int]]:
    """Land and promote the scene catalogue, archive scene files, publish, compute indices, purge."""
    lake.landing.append("satellite_metadata", src["satellite_metadata"], T.SATELLITE_METADATA, run.next_entry())
    waiting = lake.landing.read("satellite_metadata", T.SATELLITE_METADATA, before=run.next_entry())
    raw_cat = zone_jobs.promote_scene_catalogue(waiting, lake.raw, run)
    images = zone_jobs.archive_scene_files(src["scene_tiles"], lake.raw, "scene_images", "image_path",
                                           T.RAW_SCENE_IMAGES, run)
    files = zone_jobs.archive_scene_files(src["scene_sidecars"], lake.raw, "scene_files", "meta_path",
                                          T.RAW_SCENE_FILES, run)
    published = zone_jobs.publish_catalogue(lake.raw.read("satellite_metadata", T.SATELLITE_METADATA),
                                            lake.exploration, run)
    tiles = images.withColumnRenamed("path", "image_path")
    sidecars = files.select(F.col("path").alias("meta_path"), "content")
    rows, rejects = zone_jobs.compute_vegetation_indices(
        lake.exploration.read("satellite_metadata", T.SATELLITE_METADATA), tiles, sidecars,
        lake.exploration, run)
    zone_jobs.purge(lake.landing, "satellite_metadata", T.SATELLITE_METADATA, run)
    return [
        ("promote", "satellite_metadata", raw_cat.count()),
        ("archive", "scene_images", images.count()),
        ("archive", "scene_files", files.count()),
        ("publish", "satellite_metadata", published.count()),
        ("indices", "vegetation_indices", rows.count()),
        ("indices", "vegetation_rejects", rejects.count()),
        ("purge", "satellite_metadata", lake.landing.read("satellite_metadata", T.SATELLITE_METADATA).count()),
    ]


def run_zone_day(src: dict[str, DataFrame], lake: Lake, run: Run,
                 services: dict[str, Transport] | None = None) -> list[tuple[str, str, int]]:
    """One day of zone loads in clock order; returns (step, table, rows) per step.

    01:00 farm replicas; 01:15-01:45 the services are asked for every pending field
    and every weather location, and their replies land; 08:00 landing to raw; 09:00 raw
    to exploration; then the scene steps; 11:00 warehouse staging; 20:00 landing purge,
    only after promotion succeeded. ``services`` holds what sends a request to the services
    ``soil_data``, ``meteo_data`` and ``agro_meteo_data``. Without it the latest reply that
    ``src`` holds for a point answers in their place.
    Re-running a day with the same ``run`` clock rewrites that day's entries.
    """
    replicated = replicate_farm_database(src, lake.exploration, run)
    replicated += replicate_farm_database(dimension_sources(src), lake.exploration, run, catalog.OTHER_REPLICAS)
    report = [("replicate", t, n) for t, n in replicated]

    def ask_soil(points: DataFrame) -> DataFrame:
        if services:
            return enrich_points(points, services["soil_data"], "field_id")
        return enrich_points(with_archive(points, src["soil_responses"], "field_id", "soil_grid_data",
                                          ["fetched_at", "response_id"]), archived_reply, "field_id")

    def land_weather(name: str, points: DataFrame) -> DataFrame:
        if not services:
            points = with_archive(points, src[name], "meteo_location_id", name, ["created_on", "meteo_landing_id"])
        transport = services[name] if services else archived_reply
        return zone_jobs.fetch_and_land(points, transport, "meteo_location_id", lake.landing, name, name, run)[0]

    landing_soil, _, flags = zone_jobs.fetch_soil(src["farm_fields"], ask_soil, lake.landing, run)
    locations, day = src["meteo_locations"], run.run_ts.date()
    landing_meteo = land_weather("meteo_data", requests.weather_request_table(locations, day))
    landing_agro = land_weather("agro_meteo_data", requests.agro_weather_request_table(locations, day))
    report += [("land", "soil_data", landing_soil.count()), ("land", "meteo_data", landing_meteo.count()),
               ("land", "agro_meteo_data", landing_agro.count()),
               ("flag", "fields", flags.filter("soil_grid_imported").count())]

    raw_soil = zone_jobs.promote(landing_soil, lake.raw, "soil_data", ["field_id"], T.RAW_SOIL, run)
    keys = ["meteo_landing_id", "meteo_location_id"]
    # All that has landed, so that what a stopped run left behind is promoted before the purge.
    # A rerun looks past the purge of its first attempt.
    landed = run.next_entry()
    waiting_meteo = lake.landing.read("meteo_data", T.RAW_METEO, before=landed)
    waiting_agro = lake.landing.read("agro_meteo_data", T.RAW_AGRO_METEO, before=landed)
    raw_meteo = zone_jobs.promote(waiting_meteo, lake.raw, "meteo_data", keys, T.RAW_METEO, run, True)
    raw_agro = zone_jobs.promote(waiting_agro, lake.raw, "agro_meteo_data", keys, T.RAW_AGRO_METEO, run, True)
    report += [("promote", "soil_data", raw_soil.count()), ("promote", "meteo_data", raw_meteo.count()),
               ("promote", "agro_meteo_data", raw_agro.count())]

    profile = zone_jobs.load_soil_profile(lake.raw.read("soil_data", T.RAW_SOIL), lake.exploration, run)
    hourly = zone_jobs.load_hourly(lake.raw.read("meteo_data", T.RAW_METEO), lake.exploration,
                                   "hourly_meteo_data", run)
    hourly_agro = zone_jobs.load_hourly(lake.raw.read("agro_meteo_data", T.RAW_AGRO_METEO), lake.exploration,
                                        "hourly_agro_meteo_data", run)
    report += [("flatten", "soil_data", profile.count()), ("flatten", "hourly_meteo_data", hourly.count()),
               ("flatten", "hourly_agro_meteo_data", hourly_agro.count())]

    report += load_scenes(src, lake, run)
    report += farm_to_staging(lake, run)

    for name, schema in (("soil_data", T.LANDING_SOIL), ("meteo_data", T.RAW_METEO),
                         ("agro_meteo_data", T.RAW_AGRO_METEO)):
        zone_jobs.purge(lake.landing, name, schema, run)
        report.append(("purge", name, lake.landing.read(name, schema).count()))
    return report


def daily_zone_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One day of the zone loads over the landed tables in ``source_dir``.

    The landed reply tables answer in place of the services. ``root`` is the folder of a
    lake that lasts, to which a later run only adds what is new; without it the run starts
    an empty lake in the shared folder.
    """
    lake = Lake(spark, root or shared_folder(spark, "daily_zone_run"))
    return _report(spark, run_zone_day(_sources(spark, source_dir), lake, Run()))


def farm_to_staging_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replicas and exploration tables from ``source_dir``, then the warehouse staging load."""
    src = _sources(spark, source_dir)
    lake = Lake(spark, root or shared_folder(spark, "farm_to_staging_run"))
    run = Run()
    replicate_farm_database(src, lake.exploration, run)
    replicate_farm_database(dimension_sources(src), lake.exploration, run, catalog.OTHER_REPLICAS)
    zone_jobs.load_soil_profile(src["soil_responses"], lake.exploration, run)
    zone_jobs.load_hourly(src["meteo_data"], lake.exploration, "hourly_meteo_data", run)
    zone_jobs.load_hourly(src["agro_meteo_data"], lake.exploration, "hourly_agro_meteo_data", run)
    zone_jobs.compute_vegetation_indices(src["satellite_metadata"], src["scene_tiles"],
                                         src["scene_sidecars"], lake.exploration, run)
    return _report(spark, farm_to_staging(lake, run))


def satellite_chain(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Promote the landed catalogue, archive scene files, publish, compute indices, purge."""
    lake = Lake(spark, root or shared_folder(spark, "satellite_chain"))
    return _report(spark, load_scenes(_sources(spark, source_dir), lake, Run()))
