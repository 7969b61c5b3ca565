"""Soil requests with a lasting log, so that a field that was answered is never asked again.

Requests go out in waves, and each wave's outcomes are committed to the log before the next
one starts. A run that breaks off keeps the waves it finished. When it is repeated under
its own run time, it asks only for what the log lacks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.functions.load_columns import loaded_at
from agrolake.operators.loads import insert_if_absent
from agrolake.plans.zone_jobs import Lake
from agrolake.sources import tables as T
from agrolake.sources.requests import soil_request_table
from agrolake.sources.zones import Run, stored

LOG = "soil_request_log"
REQUEST_LOG = T.schema("field_id bigint, asked_on timestamp_ntz, answered boolean, payload string, error string")
# Requests per wave: at most these are sent again after a run broke off.
WAVE = 10_000


def has_layers(payload: Column) -> Column:
    """Whether a soil document holds at least one layer; error bodies and empty lists don't."""
    layers = F.from_json(payload, "properties struct<layers: array<string>>")["properties"]["layers"]
    return F.coalesce(F.size(layers) > 0, F.lit(False))


def request_log(lake: Lake) -> DataFrame:
    """One row per request ever sent, with its outcome."""
    return lake.landing.read(LOG, REQUEST_LOG)


def open_requests(fields: DataFrame, log: DataFrame, run: Run) -> DataFrame:
    """Requests of the fields that have no answer and were not asked in this run; ``earlier`` counts past ones."""
    asked = log.groupBy("field_id").agg(
        F.count("*").alias("earlier"), F.bool_or(F.col("answered") | (F.col("asked_on") == loaded_at(run.run_ts))).alias("done"))
    return (soil_request_table(fields).dropDuplicates(["field_id"]).join(asked, "field_id", "left")
            .filter(~F.coalesce("done", F.lit(False))).drop("done").fillna(0, ["earlier"]))


def ask_logged(fields: DataFrame, ask: Callable[[DataFrame], DataFrame], lake: Lake, run: Run, wave: int = WAVE) -> None:
    """Send every open request once and log its outcome, wave by wave.

    ``ask`` turns requests into replies (entity_id, payload, error), as ``enrich_points``
    does with a transport.
    """
    due = stored(open_requests(fields, request_log(lake), run), "open-requests")
    waves = -(-due.count() // wave)
    own = f"{run.run_ts:%Y%m%dT%H%M%S%f}"
    logged = sum(own in entry for entry, _ in lake.landing.entries(LOG))  # waves of an earlier attempt at this run
    for number in range(waves):
        replies = ask(due.filter(F.pmod(F.xxhash64("field_id"), F.lit(waves)) == number))
        outcomes = replies.select(F.col("entity_id").alias("field_id"), loaded_at(run.run_ts).alias("asked_on"),
                                  has_layers(F.col("payload")).alias("answered"), "payload", "error")
        lake.landing.append(LOG, outcomes, REQUEST_LOG, f"{own}-{logged + number + 1:05d}")


def land_answers(lake: Lake, run: Run) -> DataFrame:
    """Land the logged answers that neither the landing nor the raw table holds; returns them."""
    entry = run.next_entry()
    held = lake.landing.read("soil_data", T.LANDING_SOIL, before=entry).select("field_id").unionByName(
        lake.raw.read("soil_data", T.RAW_SOIL, before=entry).select("field_id"))
    answers = request_log(lake).filter("answered").select("field_id", F.col("payload").alias("soil_grid_data"))
    return lake.landing.append("soil_data", insert_if_absent(answers, held, ["field_id"]), T.LANDING_SOIL, entry)


def fetch_open_soil(fields: DataFrame, ask: Callable[[DataFrame], DataFrame], lake: Lake, run: Run,
                    wave: int = WAVE) -> DataFrame:
    """One run: ask for every field without an answer, then land what was answered, also in runs that broke off."""
    ask_logged(fields, ask, lake, run, wave)
    return land_answers(lake, run)
