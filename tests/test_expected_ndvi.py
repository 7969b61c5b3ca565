"""Expected NDVI: exact parts recovered from made-up scenes, quality on landed ones, no look ahead."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import cos, pi

import numpy as np
from pyspark.sql import functions as F

from agrolake.operators.expectation import expected_ndvi
from agrolake.plans import reports

SCENES = "field_id long, image_path string, interval_to timestamp_ntz, indices_ndvi_mean double"
SINCE = datetime(2025, 1, 1)


def scenes_of(offsets, start, days, step=7):
    """Scenes made up for the test: a yearly wave plus each field's offset."""
    dates = [start + timedelta(days=d) for d in range(0, days, step)]
    return [(f, f"{f}/{d:%Y%m%d}", d, 0.4 - 0.2 * cos(2 * pi * d.timetuple().tm_yday / 365.25) + offset)
            for f, offset in offsets.items() for d in dates]


def test_curve_and_offsets_are_learned(spark):
    past = scenes_of({1: 0.1, 2: -0.1, 3: 0.0, None: 0.0}, datetime(2023, 1, 1), 730)
    later = scenes_of({1: 0.1, 2: -0.1, 4: 0.0}, SINCE, 300, 30)
    odd = [(1, "nan", SINCE, float("nan")), (1, "null", SINCE, None), (1, "inf", SINCE, float("inf"))]
    found = expected_ndvi(spark.createDataFrame(past + later + odd, SCENES), SINCE).collect()
    assert len(found) == len(later) and all(abs(r["ndvi_gap"]) < 0.01 for r in found)
    changed = [(f, p, d, -v) for f, p, d, v in later]
    again = expected_ndvi(spark.createDataFrame(past + changed, SCENES), SINCE).collect()
    expected = lambda rows: {r["image_path"]: round(r["ndvi_expected"], 12) for r in rows}
    assert expected(again) == expected(found)


def test_few_or_no_past_scenes(spark):
    later = scenes_of({1: 0.0}, SINCE, 60, 30)
    assert {r["ndvi_expected"] for r in expected_ndvi(spark.createDataFrame(later, SCENES), SINCE).collect()} == {None}
    one = [(2, "x", datetime(2024, 7, 1), 0.6)]
    found = expected_ndvi(spark.createDataFrame(one + later, SCENES), SINCE).collect()
    assert all(abs(r["ndvi_expected"] - 0.6) < 1e-9 for r in found) and len(found) == len(later)


def test_expectation_beats_the_median(spark, data_dir):
    scenes = reports.processed_scenes(spark, f"{data_dir}/sf0.1")
    found = expected_ndvi(scenes, SINCE).toPandas()
    past = scenes.filter(F.col("interval_to") < F.lit(str(SINCE)).cast("timestamp_ntz")).toPandas()["indices_ndvi_mean"]
    plain = np.median(np.abs(found["ndvi_mean"] - np.nanmedian(past.astype(float))))
    assert np.median(np.abs(found["ndvi_gap"])) <= 0.5 * plain
