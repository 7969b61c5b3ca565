"""Hourly flattening, latest readings and soil profiles on hand-built documents."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from agrolake.operators import soil, weather
from agrolake.sources import tables as T


def _doc(hours):
    return json.dumps({"hours": hours, "meta": {"cost": 1}})


# Service documents made up for the test: missing measure, null and text values, offsets.
DOCS = [
    (1, 10, _doc([{"time": "2024-03-17T05:00:00+02:00", "airTemperature": {"sg": 2.5, "noaa": 2.4},
                   "humidity": {"sg": "89.56"}, "precipitation": {"sg": None}, "pressure": {"noaa": 1000}}]),
     datetime(2024, 3, 18, 8)),
    (2, 10, _doc([{"time": "2024-03-17T05:00:00+00:00", "airTemperature": {"sg": 3.0}}]), datetime(2024, 3, 19, 8)),
    (3, 10, json.dumps({"errors": {"key": "quota"}}), datetime(2024, 3, 19, 9)),
    (4, 11, _doc([]), datetime(2024, 3, 19, 9)),
]


def test_flatten_hours_values(spark):
    raw = spark.createDataFrame(DOCS, T.METEO_DATA)
    rows = weather.hourly_weather(raw, keep=("meteo_landing_id",)).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.meteo_landing_id == 1][0]
    assert first.air_temperature == Decimal("2.5") and first.humidity == Decimal("89.56")
    assert first.precipitation is None and first.pressure is None
    assert first.meteo_time == datetime(2024, 3, 17, 5)


def test_malformed_number_fails(spark):
    bad = [(1, 10, _doc([{"time": "2024-03-17T05:00:00+00:00", "humidity": {"sg": "1,5"}}]), datetime(2024, 1, 1))]
    with pytest.raises(Exception):
        weather.hourly_weather(spark.createDataFrame(bad, T.METEO_DATA)).collect()


def test_latest_per_hour_takes_latest_document_as_is(spark):
    raw = spark.createDataFrame(DOCS, T.METEO_DATA)
    latest = weather.latest_per_hour(weather.hourly_weather(raw, keep=("meteo_landing_id",))).collect()
    assert len(latest) == 1
    assert latest[0].air_temperature == Decimal("3.0") and latest[0].humidity is None


# Soil documents made up for the test: repeated layer, unknown layer, null mean, half values.
SOIL_DOC = json.dumps({"properties": {"layers": [
    {"name": "bdod", "depths": [{"label": "0-5cm", "values": {"mean": 100.5}},
                                {"label": "5-15cm", "values": {"mean": None}}]},
    {"name": "bdod", "depths": [{"label": "0-5cm", "values": {"mean": 90}}]},
    {"name": "ocd", "depths": [{"label": "0-5cm", "values": {"mean": 7}}]},
    {"name": "clay", "depths": [{"label": "0-5cm", "values": {"mean": 255}}]},
]}})


def test_soil_profile_max_and_scaling(spark):
    docs = spark.createDataFrame([(1, 7, SOIL_DOC, datetime(2024, 1, 1)),
                                  (2, 8, '{"error": "down"}', datetime(2024, 1, 1)),
                                  (3, 9, '{"properties": {"layers": []}}', datetime(2024, 1, 1))],
                                 T.SOIL_RESPONSES)
    entries = soil.soil_layer_values(docs)
    assert entries.count() == 4
    profile = {(r.field_id, r.soil_depth): r for r in soil.soil_profile(entries, datetime(2024, 7, 1, 10)).collect()}
    assert set(profile) == {(7, "0-5cm"), (7, "5-15cm")}
    top = profile[(7, "0-5cm")]
    assert top.bdod == Decimal("1.01") and top.clay == Decimal("25.50") and top.cec is None
    assert profile[(7, "5-15cm")].bdod is None
    assert top.created_on == datetime(2024, 7, 1, 12)
