"""Approximate reports stay within their error bounds of an exact computation."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from agrolake.functions.indices import band, ndvi
from agrolake.operators import vegetation
from agrolake.plans import reports
from agrolake.sources import tables as T


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    if got not in values:
        return False
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    tolerance = max(1, 0.01 * n)
    return any(abs(rank - q * n) <= tolerance for rank in (lo, hi - 1, lo + 1, hi))


def test_temperature_quartiles_within_rank_error(spark, sf_mid):
    got = reports.approx_hourly_temperature_quantiles(spark, sf_mid).collect()
    latest = reports.hourly_weather_latest(spark, sf_mid).filter(F.col("air_temperature").isNotNull())
    groups = {}
    for r in latest.select("meteo_location_id", F.trunc(F.to_date("meteo_time"), "month").alias("m"),
                           F.col("air_temperature").cast("double").alias("t")).collect():
        groups.setdefault((r.meteo_location_id, r.m), []).append(r.t)
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.meteo_location_id, r.month)]
        assert r.n == len(values)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, q, v), (r, q)


def test_distinct_hours_within_five_percent(spark, sf_mid):
    got = {r.meteo_location_id: r for r in reports.approx_distinct_weather_hours(spark, sf_mid).collect()}
    hourly = reports.hourly_rows(spark, sf_mid)
    exact = {r.meteo_location_id: (r.n, r.d) for r in hourly.groupBy("meteo_location_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("meteo_time").alias("d")).collect()}
    assert set(got) == set(exact)
    for key, (n, d) in exact.items():
        assert got[key].row_count == n
        assert abs(got[key].distinct_hours - d) <= 0.05 * d and got[key].distinct_hours <= n


def test_field_ndvi_quartiles_within_rank_error(spark, sf_small):
    got = reports.approx_field_ndvi_quantiles(spark, sf_small).collect()
    cat, tiles, side = (T.read_source(spark, sf_small, n) for n in
                        ("satellite_metadata", "scene_tiles", "scene_sidecars"))
    keys = vegetation.processed_scene_keys(cat, tiles, side).select(
        "image_path", "field_id", F.year("interval_to").alias("year"))
    px = vegetation.pixels(tiles.join(keys, "image_path"), "field_id", "year")
    v = ndvi(band(F.col("b4")), band(F.col("b8")))
    groups = {}
    for r in px.select("field_id", "year", v.alias("v")).collect():
        if not math.isnan(r.v) and not math.isinf(r.v):
            groups.setdefault((r.field_id, r.year), []).append(r.v)
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.field_id, r.year)]
        assert r.n == len(values)
        for q, val in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(values, q, val), (r, q)
