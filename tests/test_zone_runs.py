"""Two days of the zone run: the second day adds only new rows, a rerun adds nothing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from agrolake.operators import weather
from agrolake.plans import runs
from agrolake.plans.zone_jobs import REPLIES, Lake
from agrolake.sources import requests
from agrolake.sources import tables as T
from agrolake.sources.zones import Run, shared_folder

CUT = datetime(2025, 1, 1)


def _day(src, before: bool):
    out = {}
    for name, df in src.items():
        col = "created_on" if "created_on" in df.columns else ("fetched_at" if "fetched_at" in df.columns else None)
        if col is None:
            out[name] = df
        else:
            cond = F.col(col) < F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
            out[name] = df.filter(cond if before else ~cond)
    return out


def test_two_days_and_a_rerun(spark, sf_small):
    src = {name: T.read_source(spark, sf_small, name) for name in T.SOURCE_SCHEMAS}
    lake = Lake(spark, shared_folder(spark, "two-days"))
    day1 = {(s, t): n for s, t, n in runs.run_zone_day(_day(src, True), lake, Run(datetime(2025, 1, 1, 1)))}
    tasks_day1 = lake.exploration.read("field_tasks", T.FIELD_TASKS).count()
    assert tasks_day1 == src["field_tasks"].filter(F.col("created_on") < F.lit(CUT.isoformat(" "))
                                                   .cast("timestamp_ntz")).count()
    day2 = {(s, t): n for s, t, n in runs.run_zone_day(_day(src, False), lake, Run(datetime(2025, 1, 2, 1)))}
    assert lake.exploration.read("field_tasks", T.FIELD_TASKS).count() == src["field_tasks"].count()
    assert day2[("replicate", "crops")] == 0 and day1[("replicate", "crops")] == src["crops"].count()
    # Rerunning day two with its own clock rewrites its entries: nothing is added twice.
    again = {(s, t): n for s, t, n in runs.run_zone_day(_day(src, False), lake, Run(datetime(2025, 1, 2, 1)))}
    assert again[("replicate", "field_tasks")] == day2[("replicate", "field_tasks")]
    assert lake.exploration.read("field_tasks", T.FIELD_TASKS).count() == src["field_tasks"].count()
    assert lake.staging.read("field_tasks", T.FIELD_TASKS).count() == src["field_tasks"].count()
    hourly = lake.exploration.read("hourly_meteo_data", T.HOURLY_METEO_DATA)
    assert hourly.count() <= weather.hourly_weather(src["meteo_data"]).count()
    assert lake.landing.read("meteo_data", T.RAW_METEO).count() == 0


def test_a_day_asks_the_services_and_stages_vegetation(spark, sf_small):
    src = {name: T.read_source(spark, sf_small, name) for name in T.SOURCE_SCHEMAS}
    lake, run_ts = Lake(spark, shared_folder(spark, "one-day")), datetime(2026, 1, 2, 1)
    day = {(s, t): n for s, t, n in runs.run_zone_day(src, lake, Run(run_ts))}
    assert day["stage_increment", "vegetation_indices"] == day["indices", "vegetation_indices"] > 0
    asked = requests.weather_request_table(src["meteo_locations"], run_ts.date())
    assert lake.landing.read("meteo_data_replies", REPLIES).count() == asked.count() >= day["land", "meteo_data"] > 0
    assert lake.landing.read("soil_replies", REPLIES).count() == requests.soil_request_table(src["farm_fields"]).count()
    raw = lambda: [lake.raw.read(n, s).count() for n, s in (("soil_data", T.RAW_SOIL), ("meteo_data", T.RAW_METEO))]
    first = raw()
    again = {(s, t): n for s, t, n in runs.run_zone_day(src, lake, Run(run_ts))}
    assert again == day and raw() == first and min(first) > 0
