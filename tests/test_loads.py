"""Load operators and zone jobs: insert-only, upsert, flags, marks, refresh, purge."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from agrolake.operators import loads
from agrolake.plans import catalog, zone_jobs
from agrolake.sources import tables as T
from agrolake.sources.zones import Run, Zone, shared_folder

CROPS = T.CROPS


def _zone(spark, label):
    return Zone(spark, shared_folder(spark, label))


def test_insert_if_absent_keeps_duplicates_and_null_keys(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (None, "n"), (3, "c")], "crop_id bigint, crop_name string")
    dst = spark.createDataFrame([(1, "x"), (3, "y")], "crop_id bigint, crop_name string")
    got = sorted((r.crop_id or -1, r.crop_name) for r in loads.insert_if_absent(src, dst, ["crop_id"]).collect())
    assert got == [(-1, "n"), (2, "b"), (2, "b2")]


def test_replicate_twice_appends_nothing_and_never_updates(spark):
    zone = _zone(spark, "replicate")
    spec = catalog.Replica("crops", "crops", "crop_id", CROPS)
    zone.replace("crops", spark.createDataFrame([(1, "OLD")], CROPS), CROPS, Run(datetime(2000, 1, 1)).next_entry())
    src = spark.createDataFrame([(1, "new name"), (2, "b ")], CROPS)
    first = zone_jobs.replicate(src, zone, spec, Run())
    second = zone_jobs.replicate(src, zone, spec, Run())
    assert [tuple(r) for r in first.collect()] == [(2, "b ")]
    assert second.count() == 0
    assert sorted(tuple(r) for r in zone.read("crops", CROPS).collect()) == [(1, "OLD"), (2, "b ")]


def test_mark_imported_only_pending_succeeded_and_idempotent(spark):
    fields = spark.createDataFrame([(1, False), (2, False), (3, True), (4, None), (5, None)],
                                   "field_id bigint, soil_grid_imported boolean")
    ok = spark.createDataFrame([(1,), (1,), (4,)], "field_id bigint")
    once = loads.mark_imported(fields, ok)
    twice = loads.mark_imported(once, ok)
    want = {1: True, 2: False, 3: True, 4: None, 5: None}
    assert {r.field_id: r.soil_grid_imported for r in once.collect()} == want
    assert {r.field_id: r.soil_grid_imported for r in twice.collect()} == want


def test_upsert_last_write_wins(spark):
    current = spark.createDataFrame([(1, "old"), (2, "keep")], "field_id bigint, soil_grid_data string")
    replies = spark.createDataFrame(
        [(1, "a", datetime(2025, 1, 1), 5), (1, "b", datetime(2025, 1, 2), 1), (1, "c", datetime(2025, 1, 2), 2),
         (3, "d", datetime(2025, 1, 1), 9)],
        "field_id bigint, soil_grid_data string, fetched_at timestamp_ntz, response_id bigint")
    latest = loads.last_per_key(replies, ["field_id"], [F.col("fetched_at"), F.col("response_id")])
    state = loads.upsert_by_key(current, latest.select("field_id", "soil_grid_data"), ["field_id"])
    assert sorted(tuple(r) for r in state.collect()) == [(1, "c"), (2, "keep"), (3, "d")]


def test_marks_and_date_filter(spark):
    empty = spark.createDataFrame([], "created_on timestamp_ntz")
    assert loads.high_water_mark(empty) == datetime(1970, 1, 1)
    assert loads.mark_date(empty) == date(2000, 1, 1)
    rows = spark.createDataFrame([(datetime(2025, 1, 1, 8),), (datetime(2025, 1, 1, 15),), (datetime(2025, 1, 2, 0),)],
                                 "created_on timestamp_ntz")
    assert loads.mark_date(rows) == date(2025, 1, 2)
    assert loads.after_date(rows, date(2025, 1, 1)).count() == 1
    assert loads.after_timestamp(rows, datetime(2025, 1, 1, 8)).count() == 2


def test_full_refresh_keeps_snapshot_on_empty_source(spark):
    zone = _zone(spark, "refresh")
    spec = catalog.Snapshot("crops", CROPS)
    old = spark.createDataFrame([(1, "a"), (2, "b")], CROPS)
    assert zone_jobs.full_refresh(old, zone, spec, Run())
    assert not zone_jobs.full_refresh(old.filter("crop_id < 0"), zone, spec, Run())
    assert zone.read("crops", CROPS).count() == 2
    assert zone_jobs.full_refresh(old.filter("crop_id = 2"), zone, spec, Run())
    assert [tuple(r) for r in zone.read("crops", CROPS).collect()] == [(2, "b")]


def test_stage_increment_strictly_after_mark(spark):
    zone = _zone(spark, "increment")
    spec = catalog.Increment("field_tasks", T.FIELD_TASKS)
    tasks = spark.createDataFrame(
        [(i, datetime(2025, 1, i)) for i in range(1, 6)], "field_task_id bigint, created_on timestamp_ntz")
    full = tasks.select(*[F.col(f.name) if f.name in tasks.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in T.FIELD_TASKS.fields])
    zone.replace("field_tasks", full.filter("field_task_id <= 3"), T.FIELD_TASKS, Run(datetime(2000, 1, 1)).next_entry())
    late = full.unionByName(full.filter("field_task_id = 1").withColumn("field_task_id", F.lit(99).cast("bigint")))
    added = zone_jobs.stage_increment(late, zone, spec, Run())
    assert sorted(r.field_task_id for r in added.collect()) == [4, 5]
    assert zone_jobs.stage_increment(late, zone, spec, Run()).count() == 0


def test_purge_keeps_schema(spark):
    zone = _zone(spark, "purge")
    zone.append("meteo_data", spark.createDataFrame([(1, 2, "{}", datetime(2025, 1, 1))], T.RAW_METEO),
                T.RAW_METEO, Run().next_entry())
    zone_jobs.purge(zone, "meteo_data", T.RAW_METEO, Run())
    after = zone.read("meteo_data", T.RAW_METEO)
    assert after.count() == 0 and after.schema == T.RAW_METEO


def test_uncommitted_entry_is_invisible(spark):
    zone = _zone(spark, "commit")
    zone.append("crops", spark.createDataFrame([(1, "a")], CROPS), CROPS, "20250101T000000000000-00001")
    broken = f"{zone.path('crops')}/b-20250102T000000000000-00001"
    spark.createDataFrame([(2, "b")], CROPS).write.parquet(broken)
    os.remove(f"{broken.replace('file:', '')}/_SUCCESS")
    assert [r.crop_id for r in zone.read("crops", CROPS).collect()] == [1]


def test_read_before_excludes_later_entries(spark):
    zone = _zone(spark, "before")
    zone.append("crops", spark.createDataFrame([(1, "a")], CROPS), CROPS, "20250101T000000000000-00001")
    zone.append("crops", spark.createDataFrame([(2, "b")], CROPS), CROPS, "20250102T000000000000-00001")
    assert zone.read("crops", CROPS, before="20250102T000000000000-00001").count() == 1
    assert zone.read("crops", CROPS).count() == 2


@pytest.mark.parametrize("name", ["fields", "field_tasks"])
def test_replica_specs_read_declared_types(spark, sf_small, name):
    spec = next(r for r in catalog.FARM_REPLICAS if r.name == name)
    zone = _zone(spark, f"types-{name}")
    written = zone_jobs.replicate(T.read_source(spark, sf_small, spec.source), zone, spec, Run())
    assert written.schema == spec.schema


def test_compaction_keeps_rows_and_shortens_reads(spark):
    zone = _zone(spark, "compact")
    for day in range(1, 6):
        zone.append("crops", spark.createDataFrame([(day, f"c{day}")], CROPS), CROPS,
                    f"2025010{day}T000000000000-00001")
    assert len(zone.live_paths("crops")) == 5
    zone.compact("crops", CROPS, "20250106T000000000000-00001")
    zone.append("crops", spark.createDataFrame([(9, "c9")], CROPS), CROPS, "20250107T000000000000-00001")
    assert len(zone.live_paths("crops")) == 2
    assert sorted(r.crop_id for r in zone.read("crops", CROPS).collect()) == [1, 2, 3, 4, 5, 9]


def test_new_rows_by_keys_equals_insert_if_absent(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (None, "n"), (3, "c"), (4, "d")],
                                "crop_id bigint, crop_name string")
    dst = spark.createDataFrame([(1, "x"), (3, "y")], "crop_id bigint, crop_name string")
    got = loads.new_rows_by_keys(src, dst, ["crop_id"])
    want = loads.insert_if_absent(src, dst, ["crop_id"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
