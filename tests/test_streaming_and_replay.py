"""Streams survive restarts; the daily replay equals running every day in order."""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta

import pandas as pd
from pyspark.sql import functions as F

from agrolake.operators import weather
from agrolake.plans import reports
from agrolake.sources import tables as T
from agrolake.sources.zones import shared_folder
from agrolake.streaming import flows


def test_stream_restart_neither_loses_nor_repeats(spark, sf_mid):
    raw = T.read_source(spark, sf_mid, "meteo_data")
    landing = shared_folder(spark, "stream-landing")
    flow = flows.Flow(spark, shared_folder(spark, "stream-flow"))
    parts = raw.withColumn("_half", (F.col("meteo_landing_id") % 2).cast("int"))
    for half in (0, 1):
        parts.filter(F.col("_half") == half).drop("_half").write.mode("append").parquet(f"{landing}/meteo_data")
        stream = spark.readStream.schema(T.METEO_DATA).parquet(f"{landing}/meteo_data")
        flows.hourly_flow(stream, flow, agro=False)
    # A restart with nothing new changes nothing.
    flows.hourly_flow(spark.readStream.schema(T.METEO_DATA).parquet(f"{landing}/meteo_data"), flow, agro=False)
    got = flow.zone.read("hourly_meteo_data", T.HOURLY_METEO_DATA)
    want = weather.hourly_weather(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_soil_profile_matches_batch(spark, sf_mid):
    got = flows.stream_soil_profile(spark, sf_mid).drop("created_on")
    want = reports.soil_profiles(spark, sf_mid).drop("created_on")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _replay_by_day(docs: pd.DataFrame) -> pd.DataFrame:
    """Brute force: run the 09:00 date-mark load for every day in order."""
    target_max, entered = None, []
    day = date(2024, 1, 1)
    while day <= date(2026, 1, 31):
        cut = pd.Timestamp(datetime.combine(day, time(9)))
        mark = target_max.date() if target_max is not None else date(2000, 1, 1)
        seen = docs[docs.created_on < cut]
        new = seen[seen.created_on.dt.date > mark]
        if len(new):
            entered.append(new)
            # Only documents with hours reach the table whose latest load time is the mark.
            top = new.created_on[new.has_hours].max()
            if pd.isna(top):
                day += timedelta(days=1)
                continue
            target_max = top if target_max is None else max(target_max, top)
        day += timedelta(days=1)
    return pd.concat(entered)


def test_daily_replay_equals_day_by_day(spark, sf_mid):
    docs = pd.read_parquet(f"{sf_mid}/meteo_data.parquet", columns=["meteo_landing_id", "created_on", "meteo_data"])
    docs["has_hours"] = [bool(json.loads(d).get("hours")) for d in docs.pop("meteo_data")]
    want = _replay_by_day(docs)
    got = reports.daily_replay_hourly_weather(spark, sf_mid)
    raw = T.read_source(spark, sf_mid, "meteo_data")
    keys = spark.createDataFrame(
        [(int(r.meteo_landing_id), r.created_on.to_pydatetime()) for r in want.drop_duplicates().itertuples()],
        "meteo_landing_id bigint, created_on timestamp_ntz")
    expected = weather.hourly_weather(raw.join(keys, ["meteo_landing_id", "created_on"], "left_semi"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_daily_soil_replay_equals_daily_chain(spark, sf_small):
    from agrolake.plans import zone_jobs
    from agrolake.sources.zones import Run

    responses = T.read_source(spark, sf_small, "soil_responses")
    days = sorted(r.d for r in responses.select(F.to_date("fetched_at").alias("d")).distinct().collect())
    lake = zone_jobs.Lake(spark, shared_folder(spark, "soil-replay"))
    for day in days:
        run = Run(datetime.combine(day, time(8)))
        landing = zone_jobs.upsert_soil_landing(
            responses.filter(F.to_date("fetched_at") == F.lit(day)), lake.landing, run)
        zone_jobs.promote(landing, lake.raw, "soil_data", ["field_id"], T.RAW_SOIL, run)
        zone_jobs.load_soil_profile(lake.raw.read("soil_data", T.RAW_SOIL), lake.exploration, run)
        zone_jobs.purge(lake.landing, "soil_data", T.LANDING_SOIL, run)
    chained = lake.exploration.read("soil_data", T.SOIL_DATA).drop("created_on")
    replayed = reports.daily_replay_soil(spark, sf_small).drop("created_on")
    assert chained.count() == replayed.count()
    assert chained.exceptAll(replayed).count() == 0


def test_stream_dedup_across_restarts(spark, sf_mid):
    raw = T.read_source(spark, sf_mid, "meteo_data")
    landing = shared_folder(spark, "dedup-landing")
    flow = flows.Flow(spark, shared_folder(spark, "dedup-flow"))
    # The same documents land twice, once per restart: the second pass adds nothing.
    for _ in range(2):
        raw.write.mode("append").parquet(f"{landing}/meteo_data")
        flows.dedup_documents_flow(spark.readStream.schema(T.METEO_DATA).parquet(f"{landing}/meteo_data"), flow)
    got = flow.zone.read("meteo_data", T.RAW_METEO)
    keys = ["meteo_landing_id", "meteo_location_id"]
    assert got.count() == raw.select(*keys).distinct().count()
    assert got.select(*keys).distinct().count() == got.count()


def test_stream_vegetation_indices_across_restarts(spark, sf_small):
    from agrolake.operators import vegetation

    catalogue = T.read_source(spark, sf_small, "satellite_metadata")
    tiles = T.read_source(spark, sf_small, "scene_tiles")
    sidecars = T.read_source(spark, sf_small, "scene_sidecars")
    landing = shared_folder(spark, "catalogue-landing")
    flow = flows.Flow(spark, shared_folder(spark, "vegetation-flow"))
    halves = catalogue.withColumn("_half", (F.col("sat_metadata_id") % 2).cast("int"))
    for half in (0, 1):
        halves.filter(F.col("_half") == half).drop("_half").write.mode("append").parquet(f"{landing}/catalogue")
        stream = spark.readStream.schema(T.SATELLITE_METADATA).parquet(f"{landing}/catalogue")
        flows.vegetation_flow(stream, tiles, sidecars, flow)
    rows, rejects = vegetation.vegetation_indices(catalogue, tiles, sidecars, datetime(2026, 1, 1))
    got = flow.zone.read("vegetation_indices", T.VEGETATION_INDICES).drop("vegetation_index_id", "created_on")
    want = rows.drop("vegetation_index_id", "created_on")
    as_text = [F.col(c).cast("string") for c in want.columns]
    assert got.count() == want.count()
    assert got.select(*as_text).exceptAll(want.select(*as_text)).count() == 0
    assert flow.zone.read("vegetation_rejects", T.VEGETATION_REJECTS).count() == rejects.count()
