"""Column functions: point parsing, IEEE index arithmetic, time text, soil units."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from agrolake.functions.documents import scene_time_range, zone_less_time
from agrolake.functions.indices import band, ndvi, savi, wdrvi
from agrolake.functions.points import wkt_point
from agrolake.operators.soil import scale_soil_unit

# Hand-typed point texts, made up for the test, covering accepted and rejected forms.
POINTS = [
    ("POINT(15.5 45.1)", (15.5, 45.1)),
    ("POINT (15.5 45.1)", (15.5, 45.1)),
    ("POINT( -15.5   45.1 )", (-15.5, 45.1)),
    ("POINT(15.5\t45.1)", (15.5, 45.1)),
    ("POINT(15.5 45.1) -- checked", (15.5, 45.1)),
    ("POINT(45.1 15.5)", (45.1, 15.5)),
    ("POINT(15. .5)", (15.0, 0.5)),
    (" POINT(15.5 45.1)", None),
    ("point(15.5 45.1)", None),
    ("SRID=4326;POINT(15.5 45.1)", None),
    ("POINT(15.5 45.1 120)", None),
    ("POINT(1e1 45.1)", None),
    ("POINT(+15.5 45.1)", None),
    ("POINT(15.5.1 45.1)", None),
    ("POINT(- 45.1)", None),
    ("POINT(15.5,45.1)", None),
    ("", None),
    (None, None),
]


def test_wkt_point(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(POINTS)], "i int, t string")
    got = {r.i: r for r in df.select("i", wkt_point(F.col("t")).alias("p")).select("i", "p.*").collect()}
    for i, (text, expected) in enumerate(POINTS):
        r = got[i]
        if expected is None:
            assert (r.is_valid, r.lon, r.lat) == (False, None, None), text
        else:
            assert r.is_valid and (r.lon, r.lat) == expected, text


def _ieee(num, den):
    if math.isnan(num) or math.isnan(den):
        return math.nan
    if den == 0:
        return math.nan if num == 0 else math.copysign(math.inf, num)
    return num / den


BANDS = [(0.1, 0.5), (0.0, 0.0), (0.2, -0.2), (-0.25, -0.25), (0.3, math.nan), (None, 0.4),
         (-0.01, 0.02), (1e-8, -1e-8), (0.5, -5.0), (2.0, 0.0)]


def test_indices_follow_ieee(spark):
    df = spark.createDataFrame(BANDS, "b4 float, b8 float")
    b4, b8 = band(F.col("b4")), band(F.col("b8"))
    rows = df.select("b4", "b8", ndvi(b4, b8).alias("n"), savi(b4, b8).alias("s"),
                     wdrvi(b4, b8).alias("w")).collect()
    for r in rows:
        x4 = math.nan if r.b4 is None else float(r.b4)
        x8 = math.nan if r.b8 is None else float(r.b8)
        for got, want in ((r.n, _ieee(x8 - x4, x8 + x4)), (r.s, _ieee((x8 - x4) * 1.5, x8 + x4 + 0.5)),
                          (r.w, _ieee(0.1 * x8 - x4, 0.1 * x8 + x4))):
            assert (math.isnan(got) and math.isnan(want)) or got == pytest.approx(want, rel=1e-12)
    zero = [r for r in rows if r.b4 == 0 and r.b8 == 0][0]
    assert math.isnan(zero.n) and math.isnan(zero.w) and zero.s == 0.0


def test_zone_less_time_drops_offset(spark):
    df = spark.createDataFrame([("2024-03-17T05:00:00+02:00",), ("2024-03-17T05:00:00+00:00",),
                                ("2024-03-17T05:00:00Z",)], "t string")
    got = [r.x for r in df.select(zone_less_time(F.col("t")).alias("x")).collect()]
    assert {g.hour for g in got} == {5}


SIDECARS = [
    ('{"request": {"payload": {"input": {"data": [{"dataFilter": {"timeRange": '
     '{"from": "2024-01-06T00:00:00Z", "to": "2024-01-12T23:59:59Z"}}}]}}}}', True),
    ('{\n  "request": {\n    "payload": {"input": {"data": [{"dataFilter": {"timeRange": '
     '{"from": "2024-01-06T00:00:00+02:00", "to": "2024-01-12T23:59:59+02:00"}}}, '
     '{"dataFilter": {"timeRange": {"from": "1999-01-01T00:00:00Z"}}}]}}}}', True),
    ('{"request": {"payload": {"input": {"data": []}}}}', False),
    ('{"request": {"payload": {"input": {}}}}', False),
    ('{"request": {"payload": {"input": {"data": [{"dataFilter": {"timeRange": {"to": "2024-01-12T23:59:59Z"}}}]}}}}',
     False),
]


def test_scene_time_range(spark):
    df = spark.createDataFrame([(c,) for c, _ in SIDECARS], "c string")
    rows = df.select(scene_time_range(F.col("c")).alias("r")).select("r.*").collect()
    for r, (_, valid) in zip(rows, SIDECARS):
        assert r.is_valid == valid
        if valid:
            assert (r.interval_from.day, r.interval_to.hour) == (6, 23)
        else:
            assert r.interval_from is None and r.interval_to is None


def test_soil_units_round_half_away_and_overflow(spark):
    df = spark.createDataFrame([(Decimal("100.5"),), (Decimal("-100.5"),), (Decimal("149"),)],
                               "v decimal(18,6)")
    got = [r.x for r in df.select(scale_soil_unit(F.col("v"), "bdod").alias("x")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.49")]
    big = spark.createDataFrame([(Decimal("99999"),)], "v decimal(18,6)")
    with pytest.raises(Exception):
        big.select(scale_soil_unit(F.col("v"), "clay")).collect()
