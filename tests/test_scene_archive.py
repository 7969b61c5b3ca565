"""Archived scene images hold every landed tile, bands included, under its raw-zone path."""

from __future__ import annotations

from datetime import datetime

from agrolake.plans import reports, zone_jobs
from agrolake.plans.zone_jobs import Lake
from agrolake.sources import tables as T
from agrolake.sources.zones import Run, shared_folder


def test_archive_keeps_every_tile(spark, sf_small):
    landed = spark.read.parquet(f"{sf_small}/scene_tiles.parquet").collect()
    archived = {(r["path"], r["tile_index"]): r for r in reports.archive_scene_images(spark, sf_small).collect()}
    assert landed and len(archived) == len({(r["image_path"], r["tile_index"]) for r in landed})
    for tile in landed:
        path = tile["image_path"].replace("/landing/", "/raw_zone/")
        copy = archived[path, tile["tile_index"]].asDict()
        shared = copy.keys() & tile.asDict().keys() - {"path"}
        assert len(shared) > 1
        assert repr({k: copy[k] for k in sorted(shared)}) == repr({k: tile[k] for k in sorted(shared)})


def test_only_changed_files_are_written_again(spark):
    # Sidecar texts are made up for the test.
    zone = Lake(spark, shared_folder(spark, "archive")).raw
    folder, written = zone.path("scene_files"), []
    for day, texts in enumerate([{"a": "1", "b": "2"}, {"a": "1", "b": "2"}, {"a": "1", "b": "3", "c": None}], 1):
        landing = spark.createDataFrame([(f"/data/landing/{k}", v) for k, v in texts.items()], T.SCENE_SIDECARS)
        now = zone_jobs.archive_scene_files(landing, zone, "scene_files", "meta_path", T.RAW_SCENE_FILES, Run(datetime(2026, 1, day)))
        assert {r["path"][-1]: r["content"] for r in now.collect()} == texts
        written.append(spark.read.parquet(*[f"{folder}/{entry}" for entry, _ in zone.entries("scene_files")]).count())
    assert written == [2, 2, 4]
