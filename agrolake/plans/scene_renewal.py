"""Taking in scene images that are delivered again, and renewing only what they change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from agrolake.operators import vegetation
from agrolake.operators.scenes import file_digests, tile_digest
from agrolake.plans.zone_jobs import Lake
from agrolake.sources import tables as T
from agrolake.sources.keyed import KeyedTable
from agrolake.sources.zones import Run, stored

ARCHIVED_TILES = StructType([*T.SCENE_TILES.fields, StructField("digest", LongType())])
SCENE_INDEX = StructType([StructField("sat_metadata_id", LongType()), *T.VEGETATION_INDICES.fields])


def scene_archive(lake: Lake) -> KeyedTable:
    """Tiles of the latest delivery of every image."""
    return KeyedTable(lake.raw, "scene_archive", ARCHIVED_TILES, "image_path")


def scene_index(lake: Lake) -> KeyedTable:
    """Vegetation statistics of every processed catalogue row, from the archived image."""
    return KeyedTable(lake.exploration, "scene_index", SCENE_INDEX, "sat_metadata_id")


def renew_scenes(catalogue: DataFrame, delivered: DataFrame, sidecars: DataFrame, lake: Lake, run: Run) -> DataFrame:
    """Take delivered images into the archive and bring the index up to date; returns the paths that changed.

    An image is taken in if it is new or any of its values differs from the archived ones.
    Index rows are computed for the catalogue rows of these images and for those that have
    none yet. The archive is written last: if a run breaks off before that, the next one
    still finds the images changed and does both again.
    """
    start = run.next_entry()
    archive, index = scene_archive(lake), scene_index(lake)
    held, arrived = archive.read(start), delivered.withColumn("digest", tile_digest())
    changed = stored(file_digests(arrived, "image_path").join(file_digests(held, "image_path"),
                                                              ["image_path", "digest", "parts"], "left_anti")
                     .select("image_path"), "changed-images")
    taken = arrived.join(changed, "image_path", "left_semi")
    present = held.join(changed, "image_path", "left_anti").unionByName(taken)
    due = catalogue.join(changed, "image_path", "left_semi").unionByName(
        catalogue.join(index.read(start), "sat_metadata_id", "left_anti")).dropDuplicates(["sat_metadata_id"])
    checked = stored(vegetation.scene_checks(due, present, sidecars), "scene-checks")
    wanted = checked.filter("reason is null").select("image_path").distinct()
    rows, _ = vegetation.vegetation_indices(due, present.join(wanted, "image_path", "left_semi"), sidecars, run.run_ts,
                                            checked=checked, keep=("sat_metadata_id",))
    index.put(rows, run)
    archive.put(taken, run)
    return changed
