"""Zone tables that last between runs: interrupted runs, late files and skipped documents."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from agrolake.operators import weather
from agrolake.plans import catalog, reports, runs, zone_jobs
from agrolake.plans.zone_jobs import Lake
from agrolake.sources import tables as T
from agrolake.sources.tables import read_source
from agrolake.sources.zones import Run, shared_folder
from agrolake.streaming import flows

HOUR = '{"hours": [{"time": "2024-03-01T00:00:00+00:00", "airTemperature": {"sg": %d}}]}'
STAGING = next(i for i in catalog.INCREMENTS if i.name == "hourly_meteo_data")


def counted(df):
    return Counter(map(tuple, df.collect()))


def documents(spark, *rows):
    """(landing id, location, temperature) of documents made up for the test."""
    return spark.createDataFrame([(i, place, HOUR % t, datetime(2024, 3, 1)) for i, place, t in rows], T.METEO_DATA)


def test_weather_survives_runs_that_break_off(spark):
    lake = Lake(spark, shared_folder(spark, "weather-chain"))
    staged = lambda: sorted((r["meteo_location_id"], int(r["air_temperature"]), r["created_on"].day)
                            for r in lake.staging.read("hourly_meteo_data", T.HOURLY_METEO_DATA).collect())
    zone_jobs.land_weather_documents(documents(spark, (1, 1, 5), (1, 1, 5)), lake, Run(datetime(2024, 3, 1)))  # then it stopped
    second = Run(datetime(2024, 3, 2))
    zone_jobs.land_weather_documents(documents(spark, (2, 2, 6)), lake, second)
    zone_jobs.move_weather(lake, second, STAGING)
    assert staged() == [(1, 5, 2), (1, 5, 2), (2, 6, 2)]

    third = Run(datetime(2024, 3, 3))  # stops after promotion: raw has the new row, landing is not purged
    zone_jobs.land_weather_documents(documents(spark, (2, 2, 6), (3, 3, 7)), lake, third)
    waiting = lake.landing.read("meteo_data", T.RAW_METEO)
    zone_jobs.promote(waiting, lake.raw, "meteo_data", ["meteo_landing_id", "meteo_location_id"], T.RAW_METEO, third, True)
    zone_jobs.move_weather(lake, Run(datetime(2024, 3, 4)), STAGING)
    assert staged() == [(1, 5, 2), (1, 5, 2), (2, 6, 2), (3, 7, 3)]
    assert zone_jobs.move_weather(lake, Run(datetime(2024, 3, 5)), STAGING) == {"promote": 0, "flatten": 0, "stage": 0}
    assert lake.landing.read("meteo_data", T.RAW_METEO).count() == 0


def test_late_images_are_indexed_once(spark, sf_mid):
    catalogue, tiles, sidecars = (read_source(spark, sf_mid, n) for n in ("satellite_metadata", "scene_tiles", "scene_sidecars"))
    late = catalogue.filter("field_id % 2 = 0").select("image_path").distinct()
    early = tiles.join(late, "image_path", "left_anti")
    one_go = Lake(spark, shared_folder(spark, "one-go"))
    want, never = zone_jobs.compute_vegetation_indices(catalogue, tiles, sidecars, one_go.exploration, Run(datetime(2026, 6, 1)))
    lake = Lake(spark, shared_folder(spark, "late-files"))
    written = [zone_jobs.compute_vegetation_indices(catalogue, present, sidecars, lake.exploration, Run(datetime(2026, 6, day)))[0]
               for day, present in ((1, early.limit(0)), (2, early), (3, tiles), (4, tiles))]
    sizes = [w.count() for w in written]
    assert sizes[0] == 0 and sizes[1] and sizes[2] and sizes[3] == 0
    values = lambda df: counted(df.select("field_id", "interval_to", "sample_count", F.round("indices_ndvi_mean", 9)))
    assert values(lake.exploration.read("vegetation_indices", T.VEGETATION_INDICES)) == values(want)
    left = lake.exploration.read("vegetation_rejects", T.VEGETATION_REJECTS)
    assert counted(left.select("sat_metadata_id", "reason")) == counted(never.select("sat_metadata_id", "reason"))


def test_skipped_documents_are_filled_in(spark, tmp_path):
    rows = [(1, 1, 1, datetime(2024, 3, 1, 8)), (2, 1, 2, datetime(2024, 3, 1, 15)), (2, 1, 2, datetime(2024, 3, 1, 15)),
            (3, 2, 3, datetime(2024, 3, 1, 15)), (4, 2, 4, datetime(2024, 3, 2, 8)), (5, None, 5, datetime(2024, 3, 1, 16)),
            (6, 1, 6, datetime(2027, 1, 1))]  # the last one came after the last daily run
    spark.createDataFrame([(i, place, HOUR % t, at) for i, place, t, at in rows], T.METEO_DATA).write.parquet(
        f"{tmp_path}/meteo_data.parquet")
    raw = read_source(spark, str(tmp_path), "meteo_data")
    zone = Lake(spark, shared_folder(spark, "backfill")).exploration
    zone.append("hourly_meteo_data", reports.daily_replay_hourly_weather(spark, str(tmp_path)), T.HOURLY_METEO_DATA,
                Run(datetime(2000, 1, 1)).next_entry())
    added = zone_jobs.backfill_hourly(raw, zone, "hourly_meteo_data", Run(datetime(2027, 1, 2)))
    assert sorted(int(r["air_temperature"]) for r in added.collect()) == [2, 2, 3, 5, 6]
    assert counted(zone.read("hourly_meteo_data", T.HOURLY_METEO_DATA)) == counted(weather.hourly_weather(raw))
    assert zone_jobs.backfill_hourly(raw, zone, "hourly_meteo_data", Run(datetime(2027, 1, 3))).count() == 0


def test_second_daily_run_adds_only_new_rows(spark, sf_small):
    root = shared_folder(spark, "two-days")
    first = {(r["step"], r["table_name"]): r["rows"] for r in runs.daily_zone_run(spark, sf_small, root).collect()}
    second = {(r["step"], r["table_name"]): r["rows"] for r in runs.daily_zone_run(spark, sf_small, root).collect()}
    assert first["replicate", "field_tasks"] and first["indices", "vegetation_indices"]
    grown = [k for k, n in second.items() if k[0] in ("replicate", "publish", "indices") and n and k[1] != "vegetation_rejects"]
    assert grown == [] and second["promote", "soil_data"] == second["promote", "satellite_metadata"] == 0


def test_streams_continue_under_their_root(spark, tmp_path):
    first, second = documents(spark, (1, 1, 5)), documents(spark, (2, 1, 6))
    folder, root = f"{tmp_path}/in/meteo_data.parquet", shared_folder(spark, "stream")
    first.write.parquet(folder)
    assert flows.stream_hourly_weather(spark, f"{tmp_path}/in", root).count() == 1
    second.write.mode("append").parquet(folder)
    assert flows.stream_hourly_weather(spark, f"{tmp_path}/in", root).count() == 2
    assert len(flows.Flow(spark, root).zone.entries("hourly_meteo_data")) == 2
