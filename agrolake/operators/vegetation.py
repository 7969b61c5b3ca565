"""NDVI, SAVI and WDRVI statistics of satellite scenes.

Scenes arrive as tiles of float32 band arrays. Pixels exist only inside a stage:
tiles are expanded to pixels and aggregated per image with a map-side partial
aggregate, so the shuffle carries one summary per image and task, never pixels.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolake.functions.indices import band, ndvi, no_nan, savi, wdrvi
from agrolake.functions.load_columns import load_id, loaded_at
from agrolake.operators.scenes import image_paths, scene_time_ranges
from agrolake.sources.zones import stored

INDICES = ("ndvi", "savi", "wdrvi")


def _valid_count(arr: Column) -> Column:
    return F.size(F.filter(arr, lambda x: x.isNotNull() & ~F.isnan(x)))


def pixels(tiles: DataFrame, *keep: str) -> DataFrame:
    """One row per array position: ``keep`` columns, pixel_index (0-based), b4, b8 as double.

    Positions index both arrays directly, so no zipped copy of the bands is built;
    a NULL cell (or a position past the end of a shorter band) reads as NaN.
    """
    pos = F.explode(F.when(F.size("b4") > 0, F.sequence(F.lit(1), F.size("b4")))).alias("_pos")
    px = tiles.select(*keep, "b4", "b8", pos)
    return px.select(*keep, (F.col("_pos") - 1).alias("pixel_index"),
                     band(F.try_element_at("b4", F.col("_pos"))).alias("b4"),
                     band(F.try_element_at("b8", F.col("_pos"))).alias("b8"))


def pixel_indices(tiles: DataFrame) -> DataFrame:
    """NDVI, SAVI and WDRVI of every pixel of every tile (0-based pixel index)."""
    px = pixels(tiles, "image_path", "tile_index")
    b4, b8 = F.col("b4"), F.col("b8")
    return px.select("image_path", "tile_index", "pixel_index",
                     ndvi(b4, b8).alias("ndvi"), savi(b4, b8).alias("savi"), wdrvi(b4, b8).alias("wdrvi"))


def scene_band_counts(tiles: DataFrame) -> DataFrame:
    """Valid and no-data band values per image over both bands.

    Counted on the arrays themselves (no pixel rows): a value is a sample unless
    it is NaN or NULL; zeros, negatives and infinities are samples.
    """
    per_tile = tiles.select(
        "image_path",
        (_valid_count(F.col("b4")) + _valid_count(F.col("b8"))).alias("valid"),
        (F.size("b4") + F.size("b8")).alias("cells"),
    )
    return per_tile.groupBy("image_path").agg(
        F.sum("valid").cast("bigint").alias("sample_count"),
        (F.sum("cells") - F.sum("valid")).cast("bigint").alias("no_data_count"),
    )


def _index_stats(name: str) -> list[Column]:
    v = F.col(name)
    infinite = F.sum(F.when(F.abs(v) == F.lit(float("inf")), 1).otherwise(0))
    stdev = F.when(infinite > 0, F.lit(float("nan"))).otherwise(F.stddev_pop(v))
    return [
        F.min(v).alias(f"indices_{name}_min"),
        F.max(v).alias(f"indices_{name}_max"),
        F.avg(v).alias(f"indices_{name}_mean"),
        F.when(F.count(v) > 0, stdev).alias(f"indices_{name}_stdev"),
    ]


def scene_statistics(tiles: DataFrame) -> DataFrame:
    """Per image: min, max, mean and population deviation of each index, and counts.

    NaN index values are skipped; infinities count (a mean with both signs is
    NaN, a deviation with any infinity is NaN). An image without any finite or
    infinite value keeps its row with NULL statistics. Indices are projected
    once per pixel before the aggregate, which combines partial results per
    image before the shuffle.
    """
    px = pixels(tiles, "image_path")
    b4, b8 = F.col("b4"), F.col("b8")
    values = px.select(
        "image_path",
        no_nan(ndvi(b4, b8)).alias("ndvi"), no_nan(savi(b4, b8)).alias("savi"),
        no_nan(wdrvi(b4, b8)).alias("wdrvi"),
        ((~F.isnan(b4)).cast("int") + (~F.isnan(b8)).cast("int")).alias("valid"),
    )
    aggs = [c for name in INDICES for c in _index_stats(name)]
    aggs += [F.sum("valid").cast("bigint").alias("sample_count"),
             (F.count(F.lit(1)) * 2 - F.sum("valid")).cast("bigint").alias("no_data_count")]
    return values.groupBy("image_path").agg(*aggs)


def with_statistics(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """``scenes`` with their image's statistics; an image without pixels has NULL ones and zero counts."""
    joined = scenes.join(scene_statistics(tiles), "image_path", "left")
    return joined.fillna(0, ["sample_count", "no_data_count"])


STAT_COLUMNS = [f"indices_{i}_{s}" for i in INDICES for s in ("min", "max", "mean", "stdev")]


def scene_checks(catalogue: DataFrame, tiles: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Catalogue rows with their sidecar interval and, if they cannot be processed, why.

    reason is missing_both, missing_image, missing_sidecar or invalid_time_range
    (paths compare as exact text), NULL for a processable row. Only the image
    path column of the tiles is read.
    """
    images = image_paths(tiles).withColumn("_has_image", F.lit(True))
    ranges = (scene_time_ranges(sidecars).withColumnRenamed("meta_path", "response_meta_path")
              .dropDuplicates(["response_meta_path"]))
    cat = catalogue.select("sat_metadata_id", "field_id", "image_path", "response_meta_path", "created_on")
    joined = cat.join(images, "image_path", "left").join(ranges, "response_meta_path", "left")
    has_image = F.col("_has_image").isNotNull()
    has_sidecar = F.col("is_valid").isNotNull()
    reason = (F.when(~has_image & ~has_sidecar, "missing_both")
              .when(~has_image, "missing_image")
              .when(~has_sidecar, "missing_sidecar")
              .when(~F.col("is_valid"), "invalid_time_range"))
    return joined.select("sat_metadata_id", "field_id", "image_path", "response_meta_path", "interval_from", "interval_to",
                         reason.alias("reason"), F.col("created_on").alias("catalogue_created_on"))


def vegetation_indices(catalogue: DataFrame, tiles: DataFrame, sidecars: DataFrame,
                       run_ts: datetime, processed_at: Column | None = None,
                       checked: DataFrame | None = None,
                       keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Index rows and rejects for the given catalogue rows.

    A catalogue row is processed when its image has tiles, its sidecar exists and
    the sidecar's time range is valid; it then gives one row (a scene catalogued
    twice gives two). Every other row becomes a reject with its reason. Index ids
    are stable hashes of (catalogue id, run time); created_on is the run time.
    The rejects plan never reads band values. ``processed_at`` overrides the
    processing time with an expression over ``catalogue_created_on`` (used when
    back-filling history); ``checked`` passes ``scene_checks`` already computed;
    ``keep`` names further columns of these checks that index rows carry.
    """
    if checked is None:
        checked = scene_checks(catalogue, tiles, sidecars)
    ok = checked.filter(F.col("reason").isNull())
    rows = with_statistics(ok, tiles).select(
        load_id(run_ts, F.col("sat_metadata_id")).alias("vegetation_index_id"),
        "field_id", "interval_from", "interval_to", *STAT_COLUMNS,
        "sample_count", "no_data_count",
        (loaded_at(run_ts) if processed_at is None else processed_at).alias("created_on"), *keep,
    )
    rejects = checked.filter(F.col("reason").isNotNull()).select(
        "sat_metadata_id", "field_id", "image_path", "response_meta_path", "catalogue_created_on", "reason",
        loaded_at(run_ts).alias("created_on"))
    return rows, rejects


def processed_scene_keys(catalogue: DataFrame, tiles: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Distinct (field, image) scenes that produce index rows, with their interval.

    A scene catalogued twice counts once; its interval is the one of its
    smallest valid sidecar path. Only the image path column of the tiles is read.
    """
    ranges = scene_time_ranges(sidecars).filter("is_valid") \
        .withColumnRenamed("meta_path", "response_meta_path")
    scenes = (catalogue.select("field_id", "image_path", "response_meta_path")
              .join(ranges, "response_meta_path", "inner")
              .join(image_paths(tiles), "image_path", "left_semi")
              .groupBy("field_id", "image_path")
              .agg(F.min_by(F.struct("interval_from", "interval_to"), F.col("response_meta_path")).alias("r")))
    return scenes.select("field_id", "image_path", F.col("r.interval_from").alias("interval_from"),
                         F.col("r.interval_to").alias("interval_to"))


def processed_scenes(catalogue: DataFrame, tiles: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Distinct processed (field, image) scenes with their index statistics."""
    keys = processed_scene_keys(catalogue, tiles, sidecars)
    return with_statistics(keys, tiles).select(
        "field_id", "image_path", "interval_from", "interval_to", *STAT_COLUMNS, "sample_count", "no_data_count")


def field_vegetation_timeline(scenes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each field's scenes in time order with the NDVI mean's change since the previous.

    A window partitioned by field would sort a field holding a large share of
    scenes in one task. Instead the scenes are range-partitioned on (field,
    interval_to, image_path), so a large field spans several partitions; the
    previous scene is looked up within each partition, and only the first row
    of a partition takes its predecessor from the last row of the nearest
    non-empty partition before it (a table of at most ``partitions`` rows,
    broadcast by that bound).
    """
    order = ["field_id", "interval_to", "image_path"]
    n = partitions or int(scenes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = scenes.select(*order, F.col("indices_ndvi_mean").alias("ndvi_mean"))
    # Range bounds come from a sample, so the partition of each row is fixed once
    # (stored) and both uses below read the same assignment.
    ranged = stored(rows.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    w = Window.partitionBy("_part").orderBy(*order)
    local = (ranged.withColumn("_prev_field", F.lag("field_id").over(w))
             .withColumn("_prev_mean", F.lag("ndvi_mean").over(w))
             .withColumn("_first", F.row_number().over(w) == 1))
    last = ranged.groupBy("_part").agg(
        F.max_by(F.struct("field_id", "ndvi_mean"), F.struct(*order)).alias("_last"))
    carried = last.select(
        "_part",
        F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    joined = local.join(F.broadcast(carried), "_part", "left")
    carry_same = F.col("_carry.field_id") == F.col("field_id")
    prev = (F.when(~F.col("_first"), F.when(F.col("_prev_field") == F.col("field_id"), F.col("_prev_mean")))
            .otherwise(F.when(carry_same, F.col("_carry.ndvi_mean"))))
    return joined.select(
        "field_id", "image_path", "interval_to", "ndvi_mean", prev.alias("prev_ndvi_mean"),
        (F.col("ndvi_mean") - prev).alias("ndvi_change"),
    )


def latest_vegetation_per_field(scenes: DataFrame) -> DataFrame:
    """Most recent scene per field with a usable (not NULL, not NaN) NDVI mean.

    Latest is greatest interval_to, then greatest interval_from, then smallest
    image path. Two aggregates, both combined before their shuffle, so a field
    with a large share of scenes is never sorted in one task: the latest
    interval per field, then the smallest path among the scenes with it.
    """
    usable = scenes.filter(F.col("indices_ndvi_mean").isNotNull() & ~F.isnan("indices_ndvi_mean"))
    latest = usable.groupBy("field_id").agg(F.max(F.struct("interval_to", "interval_from")).alias("_latest")) \
        .select("field_id", F.col("_latest.interval_to").alias("interval_to"),
                F.col("_latest.interval_from").alias("interval_from"))
    ties = usable.join(latest, ["field_id", "interval_to", "interval_from"], "inner")
    pick = F.min_by(F.struct("interval_to", "indices_ndvi_mean", "indices_savi_mean", "indices_wdrvi_mean"),
                    F.col("image_path"))
    return ties.groupBy("field_id").agg(F.min("image_path").alias("image_path"), pick.alias("s")).select(
        "field_id", "image_path", F.col("s.interval_to").alias("interval_to"),
        F.col("s.indices_ndvi_mean").alias("ndvi_mean"), F.col("s.indices_savi_mean").alias("savi_mean"),
        F.col("s.indices_wdrvi_mean").alias("wdrvi_mean"))


def field_ndvi_monthly(scenes: DataFrame) -> DataFrame:
    """Monthly NDVI summary per field from its scene means (month of interval_to)."""
    m = F.col("indices_ndvi_mean")
    finite = F.when(m.isNotNull() & ~F.isnan(m) & (F.abs(m) != F.lit(float("inf"))), m)
    return scenes.groupBy("field_id", F.trunc(F.to_date("interval_to"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("scene_count"),
        F.count(finite).alias("usable_count"),
        F.avg(finite).alias("avg_ndvi_mean"),
        F.min(finite).alias("min_ndvi_mean"),
        F.max(finite).alias("max_ndvi_mean"),
    )


def field_ndvi_quartiles(scenes: DataFrame, tiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of finite pixel NDVI per field and year of interval_to.

    Tiles are matched to their scene before pixels are expanded, so a shuffle (if
    the scene list is too large to broadcast) moves tiles, never pixel rows.
    ``percentile_approx`` merges partial sketches, so a large field does not
    gather its pixels in one task; each returned quartile is one of the values.
    """
    s = scenes.select("image_path", "field_id", F.year("interval_to").alias("year"))
    t = tiles.select("image_path", "tile_index", "b4", "b8")
    matched = t.join(s, "image_path")
    px = pixels(matched, "field_id", "year")
    v = ndvi(F.col("b4"), F.col("b8"))
    px = px.select("field_id", "year", v.alias("ndvi")).filter(
        ~F.isnan("ndvi") & (F.abs(F.col("ndvi")) != F.lit(float("inf"))))
    q = F.percentile_approx("ndvi", [0.25, 0.5, 0.75], accuracy)
    return (px.groupBy("field_id", "year")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("field_id", "year", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def scene_cloud_share(scene_keys: DataFrame, tiles: DataFrame) -> DataFrame:
    """Share of no-data band values per processed scene, to flag clouded acquisitions.

    Counted on the band arrays (no pixel rows); a scene whose bands are all
    no-data has share 1.
    """
    counts = scene_band_counts(tiles)
    total = F.col("sample_count") + F.col("no_data_count")
    return scene_keys.join(counts, "image_path", "inner").select(
        "field_id", "image_path", "interval_to", "sample_count", "no_data_count",
        F.when(total > 0, F.col("no_data_count") / total).alias("no_data_share"))


def finite_ndvi(scenes: DataFrame) -> DataFrame:
    """Scenes whose mean NDVI is a finite number."""
    mean = F.col("indices_ndvi_mean")
    return scenes.filter(mean.isNotNull() & ~F.isnan(mean) & (F.abs(mean) < float("inf")))


def task_vegetation_response(tasks: DataFrame, scenes: DataFrame) -> DataFrame:
    """Every task with its field's last usable scene before the due date and the first one after it.

    Scenes are reduced to one per field and day and tasks to their distinct fields and days
    first. What is left to sort for a field is bounded by the calendar, so a field with most
    of the scenes or tasks costs no more than another. Of scenes at one time the smallest
    image path counts. A side without a scene is NULL.
    """
    scene = F.struct("image_path", F.col("indices_ndvi_mean").alias("ndvi"))
    late = F.struct(-F.unix_micros(F.col("interval_to").cast("timestamp")), "image_path")
    days = finite_ndvi(scenes).filter("interval_to is not null").groupBy(
        "field_id", F.to_date("interval_to").alias("day")).agg(
        F.min_by(scene, late).alias("last"), F.min_by(scene, F.struct("interval_to", "image_path")).alias("first"))
    asked = tasks.filter("due_date is not null").select("field_id", F.col("due_date").alias("day")).distinct()
    known = asked.join(days, ["field_id", "day"], "full")
    of_field = Window.partitionBy("field_id")
    earlier = of_field.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = of_field.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    sides = known.select("field_id", F.col("day").alias("due_date"), F.last("last", ignorenulls=True).over(earlier).alias("before"),
                         F.last("first", ignorenulls=True).over(later).alias("after"))
    return tasks.select("field_task_id", "field_id", "due_date").join(sides, ["field_id", "due_date"], "left").select(
        "field_task_id", F.col("before.image_path").alias("image_before"), F.col("before.ndvi").alias("ndvi_before"),
        F.col("after.image_path").alias("image_after"), F.col("after.ndvi").alias("ndvi_after"),
        (F.col("after.ndvi") - F.col("before.ndvi")).alias("ndvi_change"))


def season_ndvi_peak(scenes: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per field and season the scene of that calendar year with the highest finite NDVI mean.

    Ties go to the earliest scene, then to the smallest image path. Fields and seasons
    without such a scene have no row.
    """
    mean = F.col("indices_ndvi_mean")
    dated = finite_ndvi(scenes).join(seasons, F.year("interval_to") == F.col("season"))
    best = F.min_by(F.struct("image_path", F.to_date("interval_to").alias("peak_date"), mean.alias("ndvi_mean")),
                    F.struct(-mean, "interval_to", "image_path"))
    return dated.groupBy("field_id", "season_id", "season").agg(best.alias("peak")).select(
        "field_id", "season_id", "season", "peak.image_path", "peak.peak_date", "peak.ndvi_mean")
