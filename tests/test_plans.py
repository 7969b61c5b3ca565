"""Physical plans: marks reach the scan, no Python in the hot path, pixels never shuffled."""

from __future__ import annotations

import contextlib
import io
from datetime import date

from agrolake.operators import loads, vegetation, weather
from agrolake.plans import reports
from agrolake.sources import tables as T


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_mark_is_pushed_to_the_scan(spark, sf_mid):
    raw = T.read_source(spark, sf_mid, "meteo_data")
    plan = plan_text(weather.hourly_weather(loads.after_date(raw, date(2025, 7, 1))))
    assert "GreaterThanOrEqual(created_on,2025-07-02T00:00)" in plan
    assert "ReadSchema: struct<meteo_location_id:bigint,meteo_data:string,created_on:timestamp_ntz>" in plan


def test_scene_statistics_stay_in_the_jvm_and_shuffle_summaries(spark, sf_mid):
    tiles = T.read_source(spark, sf_mid, "scene_tiles")
    plan = plan_text(vegetation.scene_statistics(tiles))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan
    # Top-down: final aggregate, hash exchange, partial aggregate, then the pixel expansion,
    # so the hash shuffle carries per-image summaries and never pixel rows.
    tree = plan.split("\n\n")[0].splitlines()
    names = [line.strip(" +-:").split(" (")[0].strip() for line in tree]
    hash_exchange = next(i for i, line in enumerate(tree) if "Exchange" in line)
    aggregates = [i for i, n in enumerate(names) if n.endswith("HashAggregate")]
    generate = next(i for i, n in enumerate(names) if n == "Generate")
    assert aggregates[0] < hash_exchange < aggregates[1] < generate


def test_reports_use_no_python_udfs(spark, sf_mid):
    for fn in (reports.hourly_weather_latest, reports.field_task_totals, reports.soil_layer_values,
               reports.task_reference_check, reports.weekly_task_workload):
        plan = plan_text(fn(spark, sf_mid))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__
