"""Joins of fields with scenes, moisture, weather locations and seasons against plain versions."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from agrolake.operators import places, vegetation
from agrolake.plans import reports
from tests.compare import duckdb_rows


def test_response_takes_the_scenes_around_each_task(spark):
    pick = random.Random(3)
    day = lambda: datetime(2024, 1, pick.randrange(1, 29), pick.choice([0, 12]))
    scenes = [(pick.choice([1, 1, 1, 2]), f"p{i}", day(), pick.choice([0.1 * i, None, math.nan, math.inf, i])) for i in range(60)]
    tasks = [(i, pick.choice([1, 1, 2, 3, None]), pick.choice([None, day().date(), day().date()])) for i in range(200)]
    frame = spark.createDataFrame([(f, p, t, None if m is None else float(m)) for f, p, t, m in scenes],
                                  "field_id long, image_path string, interval_to timestamp_ntz, indices_ndvi_mean double")
    found = vegetation.task_vegetation_response(
        spark.createDataFrame(tasks, "field_task_id long, field_id long, due_date date"), frame).collect()
    for r in found:
        _, field, due = tasks[r["field_task_id"]]
        usable = [s for s in scenes if s[0] == field and due and s[3] is not None and math.isfinite(s[3])]
        before = min((s for s in usable if s[2].date() < due), key=lambda s: (-s[2].timestamp(), s[1]), default=(0,) * 2 + (0, None))
        after = min((s for s in usable if s[2].date() > due), key=lambda s: (s[2], s[1]), default=(0,) * 2 + (0, None))
        assert (r["ndvi_before"], r["ndvi_after"]) == (before[3], after[3])
        assert (r["image_before"] or 0, r["image_after"] or 0) == (before[1], after[1])
    assert len(found) == len(tasks)


def test_nearest_place_anywhere_on_the_globe(spark):
    pick = random.Random(5)
    anywhere = lambda: (pick.uniform(-180, 180), math.degrees(math.asin(pick.uniform(-1, 1))))
    spots = [anywhere() for _ in range(40)] + [(179.999, 10.0), (-179.999, 10.0), (0.0, 90.0), (33.0, -90.0), (15.0, 45.0), (15.0, 45.0)]
    spots += [(15 + pick.random() / 1000, 45 + pick.random() / 1000) for _ in range(30)]
    points = [anywhere() for _ in range(150)] + spots + [(180.0, 10.0), (-180.0, 10.0), (120.0, 89.9), (15.0, 45.0)]
    found = places.nearest_place(
        spark.createDataFrame(points + [(181.0, 0.0), (0.0, 91.0), (None, None)], "lon double, lat double"),
        spark.createDataFrame([(i, *s) for i, s in enumerate(spots)] + [(99, 0.0, 95.0), (98, None, None)], "place_id long, lon double, lat double"))

    def metres(a, b):
        (x, y), (u, v) = [tuple(map(math.radians, p)) for p in (a, b)]
        h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
        return round(2 * places.EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1))))
    want = {(*p, *min((metres(p, s), i) for i, s in enumerate(spots))) for p in set(points)}
    assert {(r["lon"], r["lat"], r["metres"], r["place_id"]) for r in found.collect()} == want
    nowhere = spark.createDataFrame([], "place_id long, lon double, lat double")
    assert places.nearest_place(spark.createDataFrame(points, "lon double, lat double"), nowhere).count() == 0


def test_no_join_lists_all_pairs(spark, sf_small):
    for report in (reports.nearest_meteo_location, reports.field_soil_moisture_deficit, reports.task_vegetation_response):
        plan = report(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_audit_counts_what_names_nothing(spark, sf_mid):
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in reports.farm_load_audit(spark, sf_mid).collect()}
    assert len(found) == 14
    for table, column, other, where in (
            ("field_tasks", "field_id", "farm_fields", ""), ("field_tasks", "variety_id", "varieties", ""),
            ("agents", "agent_type_id", "farm_lookups", ""), ("farm_fields", "meteo_location_id", "meteo_locations", "")):
        _, rows = duckdb_rows(sf_mid, f"""SELECT count(*), count(*) - count({column}), count({column}) FILTER (WHERE bad),
            count(DISTINCT {column}) FILTER (WHERE bad) FROM (SELECT {column}, {column} NOT IN (
            SELECT {column} FROM {other} WHERE {column} IS NOT NULL) AS bad FROM {table})""")
        assert found[table, column] == rows[0]


def test_mart_has_a_row_per_field_and_season(spark, sf_mid):
    rows = {(r["field_id"], r["season_id"]): r for r in reports.field_season_mart(spark, sf_mid).collect()}
    _, named = duckdb_rows(sf_mid, """SELECT t.field_id, t.season_id, count(*) FROM field_tasks t JOIN farm_fields USING (field_id)
                           JOIN seasons USING (season_id) GROUP BY ALL""")
    assert {k: r["task_count"] for k, r in rows.items()} == {(f, s): n for f, s, n in named}
    _, crops = duckdb_rows(sf_mid, """SELECT field_id, season_id, arg_min(crop_id, (-n, crop_id)) FROM (SELECT field_id, season_id,
                           crop_id, count(*) AS n FROM field_tasks WHERE crop_id IS NOT NULL GROUP BY ALL) GROUP BY ALL""")
    assert all(rows[f, s]["crop_id"] == c for f, s, c in crops if (f, s) in rows)
    peaks = {(r["field_id"], r["season_id"]): r["ndvi_mean"] for r in reports.season_ndvi_peak(spark, sf_mid).collect()}
    assert {k: r["ndvi_peak"] for k, r in rows.items() if r["ndvi_peak"] is not None} == {k: v for k, v in peaks.items() if k in rows}
    weather = reports.field_daily_weather(spark, sf_mid).groupBy("field_id", F.year("day").alias("year")).count()
    days = {(r["field_id"], r["year"]): r["count"] for r in weather.collect()}
    assert all(r["weather_days"] == days.get((r["field_id"], r["season"]), 0) for r in rows.values())
    assert date(2024, 1, 1).year in {r["season"] for r in rows.values()}
