"""Scene catalogue operators: completeness, time ranges, promotion, picking new scenes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.functions.documents import scene_time_range
from agrolake.functions.load_columns import load_id, loaded_at
from agrolake.functions.paths import rewrite_zone_path
from agrolake.operators.loads import after_timestamp, insert_if_absent

CATALOGUE_COLUMNS = ["sat_metadata_id", "field_id", "image_path", "response_meta_path", "created_on"]


def scene_time_ranges(sidecars: DataFrame) -> DataFrame:
    """Requested acquisition interval of each sidecar (first data element only)."""
    r = scene_time_range(F.col("content"))
    return sidecars.select("meta_path", r.getField("interval_from").alias("interval_from"),
                           r.getField("interval_to").alias("interval_to"),
                           r.getField("is_valid").alias("is_valid"))


def image_paths(tiles: DataFrame) -> DataFrame:
    """Distinct image paths present in the tile table."""
    return tiles.select("image_path").distinct()


def tile_digest() -> Column:
    """Hash of a tile's band values, in which NULL and NaN are alike."""
    def values(band: str) -> Column:
        return F.transform(band, lambda x: F.coalesce(x.cast("float"), F.lit(float("nan")).cast("float")))
    return F.xxhash64("tile_index", F.size("b4"), values("b4"), values("b8"))


def file_digests(parts: DataFrame, path: str) -> DataFrame:
    """One digest per file out of those of its parts, in any order, and their number; reads no content."""
    return parts.groupBy(path).agg(F.sum(F.col("digest").cast("decimal(20,0)")).alias("digest"),
                                   F.count("*").alias("parts"))


def complete_scenes(catalogue: DataFrame, tiles: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Per catalogue row: whether its image and its sidecar exist (exact path text)."""
    images = image_paths(tiles).withColumn("has_image", F.lit(True))
    metas = sidecars.select(F.col("meta_path").alias("response_meta_path")).distinct() \
        .withColumn("has_sidecar", F.lit(True))
    joined = (catalogue.select("sat_metadata_id", "image_path", "response_meta_path")
              .join(images, "image_path", "left").join(metas, "response_meta_path", "left"))
    has_image = F.coalesce(F.col("has_image"), F.lit(False))
    has_sidecar = F.coalesce(F.col("has_sidecar"), F.lit(False))
    return joined.select("sat_metadata_id", has_image.alias("has_image"),
                         has_sidecar.alias("has_sidecar"), (has_image & has_sidecar).alias("complete"))


def rewrite_catalogue_paths(catalogue: DataFrame) -> DataFrame:
    """Both file paths pointed from the landing folder to the raw folder."""
    return catalogue.withColumn("image_path", rewrite_zone_path(F.col("image_path"))) \
        .withColumn("response_meta_path", rewrite_zone_path(F.col("response_meta_path")))


def promote_catalogue(landing: DataFrame, raw: DataFrame, run_ts: datetime,
                      keys: tuple[str, ...] = ("field_id", "image_path")) -> DataFrame:
    """Landed catalogue rows to append to the raw catalogue.

    Paths are rewritten to the raw folder; a scene (``keys``) landed several times
    gives one row, and a scene the raw catalogue already holds gives none, so a
    rerun before the landing purge adds nothing. Ids and load time are stamped
    from the run time.
    """
    rewritten = rewrite_catalogue_paths(landing.select("field_id", "image_path", "response_meta_path"))
    per_scene = rewritten.groupBy(*keys).agg(F.min("response_meta_path").alias("response_meta_path"))
    new = insert_if_absent(per_scene, raw, list(keys))
    return new.select(
        load_id(run_ts, *[F.col(k) for k in keys]).alias("sat_metadata_id"),
        "field_id", "image_path", "response_meta_path",
        loaded_at(run_ts).alias("created_on"),
    )


def unprocessed_scenes(catalogue: DataFrame, mark: datetime) -> DataFrame:
    """Catalogue rows loaded strictly after the latest index processing time."""
    return after_timestamp(catalogue, mark).select(*CATALOGUE_COLUMNS)
