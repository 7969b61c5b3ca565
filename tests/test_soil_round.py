"""Soil fetches: failed fields stay pending and are the only ones asked for again."""

from __future__ import annotations

import json
from datetime import datetime

from agrolake.plans import zone_jobs
from agrolake.sources import tables as T
from agrolake.sources.enrich import enrich_points
from agrolake.sources.zones import Run, shared_folder


def test_only_failed_fields_are_requested_again(spark):
    # Fields and replies are made up for the test.
    point = "POINT(15.5 45.1)"
    rows = [(1, point, False), (2, point, False), (3, "point?", False), (4, point, True), (5, point, None),
            (6, point, False)]
    fields = T.conform(spark.createDataFrame(
        [(i, None, None, None, None, None, text, None, None, flag) for i, text, flag in rows], T.FARM_FIELDS), T.FARM_FIELDS)
    clay = {"name": "clay", "unit_measure": {"d_factor": 10}, "depths": [{"label": "0-5cm", "values": {"mean": 215}}]}
    replies = {1: {"properties": {"layers": [clay]}}, 6: {"error": "no data"}}

    def service(known):
        return lambda request: json.dumps(known[request["entity_id"]])

    lake = zone_jobs.Lake(spark, shared_folder(spark, "soil-round"))
    ask = lambda known: lambda points: enrich_points(points, service(known), "field_id", concurrency=2)
    first = zone_jobs.soil_round(fields, ask(replies), lake, Run(datetime(2026, 1, 2)))
    assert sorted(map(tuple, first.collect())) == [
        (1, "landed", True, 1, False), (2, "failed", False, 0, True), (3, "bad_point", False, 0, False),
        (6, "landed", True, 0, False)]
    second = zone_jobs.soil_round(fields, ask({2: replies[1]}), lake, Run(datetime(2026, 1, 3)))
    assert sorted(map(tuple, second.collect())) == [(2, "landed", True, 1, False), (3, "bad_point", False, 0, False)]
    assert lake.landing.read("soil_data", T.LANDING_SOIL).count() == 3
    assert lake.landing.read("soil_rejects", zone_jobs.REPLIES).count() == 1
    flags = {r["field_id"]: r["soil_grid_imported"] for r in lake.landing.read("farm_fields", T.FARM_FIELDS).collect()}
    assert flags == {1: True, 2: True, 3: False, 4: True, 5: None, 6: True}
