"""Scene statistics against a NumPy computation of the same pixels."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from agrolake.operators import vegetation
from agrolake.sources import tables as T

NAN = float("nan")

# Tiles made up for the test: NaN, NULL, zero and near-cancelling pixels, an all-NaN scene.
TILES = [
    ("a", 0, 2, 2, [0.1, 0.0, NAN, 0.3], [0.5, 0.0, 0.2, None]),
    ("a", 1, 2, 1, [-0.01, 0.2], [0.02, 0.6]),
    ("b", 0, 1, 2, [NAN, NAN], [NAN, NAN]),
    ("c", 0, 1, 1, [0.25], [-0.25]),
    ("c", 1, 1, 1, [0.1], [0.1]),
]


def _numpy_stats(tiles):
    out = {}
    for path in {t[0] for t in tiles}:
        b4 = np.array([v if v is not None else np.nan for t in tiles if t[0] == path for v in t[4]], dtype=np.float32)
        b8 = np.array([v if v is not None else np.nan for t in tiles if t[0] == path for v in t[5]], dtype=np.float32)
        b4, b8 = b4.astype(np.float64), b8.astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            idx = {"ndvi": (b8 - b4) / (b8 + b4), "savi": (b8 - b4) * 1.5 / (b8 + b4 + 0.5),
                   "wdrvi": (0.1 * b8 - b4) / (0.1 * b8 + b4)}
        stats = {}
        for name, v in idx.items():
            v = v[~np.isnan(v)]
            with np.errstate(invalid="ignore"):
                stats[name] = (None, None, None, None) if v.size == 0 else (v.min(), v.max(), v.mean(), v.std())
        valid = int((~np.isnan(b4)).sum() + (~np.isnan(b8)).sum())
        out[path] = (stats, valid, 2 * b4.size - valid)
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_scene_statistics_match_numpy(spark):
    tiles = spark.createDataFrame(TILES, T.SCENE_TILES)
    want = _numpy_stats(TILES)
    for parts in (1, 3):
        got = {r.image_path: r for r in vegetation.scene_statistics(tiles.repartition(parts)).collect()}
        assert set(got) == set(want)
        for path, (stats, valid, no_data) in want.items():
            r = got[path]
            assert (r.sample_count, r.no_data_count) == (valid, no_data)
            for name, values in stats.items():
                row = [r[f"indices_{name}_{s}"] for s in ("min", "max", "mean", "stdev")]
                assert all(_same(g, w) for g, w in zip(row, values)), (path, name, row, values)


def test_band_counts_law(spark):
    tiles = spark.createDataFrame(TILES, T.SCENE_TILES)
    counts = {r.image_path: r for r in vegetation.scene_band_counts(tiles).collect()}
    sizes = tiles.groupBy("image_path").agg(F.sum(F.size("b4")).alias("n")).collect()
    for r in sizes:
        c = counts[r.image_path]
        assert c.sample_count + c.no_data_count == 2 * r.n


def test_pixel_indices_one_row_per_position(spark):
    tiles = spark.createDataFrame(TILES, T.SCENE_TILES)
    px = vegetation.pixel_indices(tiles)
    assert px.count() == sum(len(t[4]) for t in TILES)
    zero = px.filter("image_path = 'a' AND tile_index = 0 AND pixel_index = 1").first()
    assert math.isnan(zero.ndvi) and math.isnan(zero.wdrvi) and zero.savi == 0.0


def test_vegetation_rows_and_rejects(spark):
    tiles = spark.createDataFrame(TILES, T.SCENE_TILES)
    side = ('{"request": {"payload": {"input": {"data": [{"dataFilter": {"timeRange": '
            '{"from": "2024-01-06T00:00:00Z", "to": "2024-01-12T23:59:59Z"}}}]}}}}')
    sidecars = spark.createDataFrame([("a.json", side), ("c.json", '{"request": {}}')], T.SCENE_SIDECARS)
    from datetime import datetime
    cat = spark.createDataFrame([
        (1, 7, "a", "a.json", datetime(2024, 1, 13)), (2, 7, "a", "a.json", datetime(2024, 1, 14)),
        (3, 8, "c", "c.json", datetime(2024, 1, 13)), (4, 9, "z", "a.json", datetime(2024, 1, 13)),
        (5, 9, "a", "z.json", datetime(2024, 1, 13)), (6, 9, "z", "z.json", datetime(2024, 1, 13))],
        T.SATELLITE_METADATA)
    rows, rejects = vegetation.vegetation_indices(cat, tiles, sidecars, datetime(2024, 2, 1))
    assert rows.count() == 2 and rows.select("vegetation_index_id").distinct().count() == 2
    assert {(r.sat_metadata_id, r.reason) for r in rejects.collect()} == {
        (3, "invalid_time_range"), (4, "missing_image"), (5, "missing_sidecar"), (6, "missing_both")}


def test_latest_per_field_equals_window_ranking(spark, sf_mid):
    from pyspark.sql import Window

    from agrolake.plans import reports

    scenes = reports.processed_scenes(spark, sf_mid).cache()
    got = vegetation.latest_vegetation_per_field(scenes)
    usable = scenes.filter(F.col("indices_ndvi_mean").isNotNull() & ~F.isnan("indices_ndvi_mean"))
    w = Window.partitionBy("field_id").orderBy(F.col("interval_to").desc(), F.col("interval_from").desc(),
                                               F.col("image_path"))
    want = usable.withColumn("r", F.row_number().over(w)).filter("r = 1").select(
        "field_id", "image_path", "interval_to", F.col("indices_ndvi_mean").alias("ndvi_mean"),
        F.col("indices_savi_mean").alias("savi_mean"), F.col("indices_wdrvi_mean").alias("wdrvi_mean"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_timeline_equals_window_lag_for_any_partitioning(spark, sf_mid):
    from pyspark.sql import Window

    from agrolake.plans import reports

    scenes = reports.processed_scenes(spark, sf_mid).cache()
    w = Window.partitionBy("field_id").orderBy("interval_to", "image_path")
    want = scenes.select("field_id", "image_path", "interval_to", F.col("indices_ndvi_mean").alias("ndvi_mean"),
                         F.lag("indices_ndvi_mean").over(w).alias("prev_ndvi_mean"))
    want = want.withColumn("ndvi_change", F.col("ndvi_mean") - F.col("prev_ndvi_mean"))
    as_text = [F.col(c).cast("string") for c in want.columns]
    for parts in (1, 5, 32):
        got = vegetation.field_vegetation_timeline(scenes, parts).select(*as_text)
        assert got.exceptAll(want.select(*as_text)).count() == 0
        assert want.select(*as_text).exceptAll(got).count() == 0
