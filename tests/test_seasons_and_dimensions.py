"""Season reports, further dimensions, scenes without pixels and interrupted landing runs."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from agrolake.operators import farm, vegetation
from agrolake.plans import catalog, reports, runs
from agrolake.plans.zone_jobs import REPLIES, Lake
from agrolake.sources import tables as T
from agrolake.sources.zones import Run, shared_folder
from tests.compare import duckdb_rows


def test_quantity_per_hectare_counts_each_field_once(spark):
    tasks = spark.createDataFrame(
        [(1, 1, 1, 10, Decimal(6)), (1, 1, 1, 10, Decimal(2)), (1, 1, 1, 11, None), (1, 1, 1, 12, Decimal(5)),
         (1, 1, 1, 99, Decimal(5)), (None, 1, 1, 13, Decimal(1))],
        "crop_id long, season_id long, measurement_unit_id long, field_id long, total_quantity decimal(12,3)")
    fields = spark.createDataFrame([(10, Decimal(4)), (11, Decimal(7)), (12, Decimal(0)), (13, None)],
                                   "field_id long, area_ha decimal(11,2)")
    got = {r["crop_id"]: tuple(r)[3:] for r in farm.task_quantity_per_hectare(tasks, fields).collect()}
    assert got == {1: (Decimal("8.000"), Decimal("4.00"), 2.0, 3), None: (None, None, None, 1)}


def test_season_peak_breaks_ties_by_time(spark):
    day = lambda month: datetime(2024, month, 1)
    scenes = spark.createDataFrame(
        [(1, "c", day(5), 0.8), (1, "b", day(4), 0.8), (1, "a", day(3), float("nan")), (2, "d", day(4), None),
         (1, "e", datetime(2023, 4, 1), 0.9)],
        "field_id long, image_path string, interval_to timestamp_ntz, indices_ndvi_mean double")
    seasons = spark.createDataFrame([(7, 2024, "x")], T.SEASONS)
    assert [tuple(r) for r in vegetation.season_ndvi_peak(scenes, seasons).collect()] == [
        (1, 7, 2024, "b", date(2024, 4, 1), 0.8)]


def test_image_without_pixels_keeps_its_row(spark):
    scenes = spark.createDataFrame([(1, "empty"), (1, "full")], "field_id long, image_path string")
    tiles = spark.createDataFrame([("empty", [], []), ("full", [0.1], [0.5])],
                                  "image_path string, b4 array<float>, b8 array<float>")
    got = {r["image_path"]: r for r in vegetation.with_statistics(scenes, tiles).collect()}
    assert got["empty"]["indices_ndvi_mean"] is None
    assert (got["empty"]["sample_count"], got["empty"]["no_data_count"], got["full"]["sample_count"]) == (0, 0, 2)


def test_replay_takes_no_mark_from_documents_without_hours(spark, tmp_path):
    hour = '{"hours": [{"time": "2024-03-01T00:00:00+00:00", "airTemperature": {"sg": 1.0}}]}'
    refused = '{"errors": {"key": "quota"}}'  # made up for the test
    rows = [(1, 1, refused, datetime(2024, 3, 1, 8)), (2, 1, hour, datetime(2024, 3, 1, 8)),
            (3, 2, refused, datetime(2024, 3, 2, 8)), (4, 2, hour, datetime(2024, 3, 2, 15))]
    spark.createDataFrame(rows, T.METEO_DATA).write.parquet(f"{tmp_path}/meteo_data.parquet")
    got = reports.daily_replay_hourly_weather(spark, str(tmp_path))
    assert sorted(r["created_on"] for r in got.collect()) == [datetime(2024, 3, 1, 8), datetime(2024, 3, 2, 15)]


def test_dimensions_come_from_the_lookup_table(spark, sf_small):
    src = {n: reports.read_source(spark, sf_small, n) for n in ("farm_lookups", "agents", "seasons")}
    found = runs.dimension_sources(src)
    assert set(found) == {name for name, _, _ in catalog.OTHER_DIMENSIONS}
    assert "agent_type_id" in found["agents"].columns and "season" in found["seasons"].columns
    types = src["farm_lookups"].filter("production_type_id is not null")
    assert found["production_types"].count() == types.select("production_type_id").distinct().count() > 0
    _, first = duckdb_rows(sf_small, f"SELECT agro_organization_id, arg_min(lookup_name, lookup_id) FROM "
                           f"'{sf_small}/farm_lookups.parquet' WHERE agro_organization_id = 1 AND lookup_name IS NOT NULL GROUP BY 1")
    got = found["agro_organizations"].filter("agro_organization_id = 1 and agro_organization_name is not null").collect()
    assert [tuple(r) for r in got] == first


def test_documents_of_a_stopped_run_are_promoted_by_the_next(spark, sf_small):
    src = runs._sources(spark, sf_small)
    lake = Lake(spark, shared_folder(spark, "stopped-run"))
    early = src["meteo_data"].filter(F.col("meteo_landing_id") % 2 == 0)
    lake.landing.append("meteo_data", early, T.RAW_METEO, Run(datetime(2026, 1, 1)).next_entry())  # then it stopped
    late = src | {"meteo_data": src["meteo_data"].filter(F.col("meteo_landing_id") % 2 != 0)}
    report = runs.run_zone_day(late, lake, Run(datetime(2026, 1, 2)))
    keys = ["meteo_landing_id", "meteo_location_id"]
    promoted = {tuple(r) for r in lake.raw.read("meteo_data", T.RAW_METEO).select(*keys).collect()}
    fetched = {tuple(r) for r in lake.landing.read("meteo_data_replies", REPLIES).filter("error is null").select("entity_id").collect()}
    kept = {tuple(r) for r in early.select(*keys).collect()}
    assert kept < promoted and {location for _, location in promoted - kept} == {location for location, in fetched}
    staged = {name: n for step, name, n in report if step == "stage_snapshot"}
    assert len(staged) == 13 and all(staged.values())
