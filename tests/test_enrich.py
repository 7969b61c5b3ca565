"""Service enrichment as a Spark job with an in-process transport."""

from __future__ import annotations

import json

from agrolake.sources import enrich
from agrolake.sources import requests as req


class FakeTransport:
    """Replies made up for the test; one point fails as a service error would."""

    def __call__(self, request: dict) -> str:
        if request["entity_id"] == 2:
            raise IOError("503 from service")
        return json.dumps({"hours": [], "lat": request["lat"], "lng": request["lng"]})


def test_failed_point_becomes_a_reject_and_others_land(spark):
    locations = spark.createDataFrame(
        [(1, "a", "POINT(15.5 45.1)", None), (2, "b", "POINT(16 44)", None), (3, "c", "point(1 2)", None),
         (4, "d", "POINT(17 43)", None)],
        "meteo_location_id bigint, meteo_location_name string, meteo_coordinates_wkt string, meteo_coordinates string")
    from datetime import date
    requests = req.weather_request_table(locations, date(2026, 1, 2))
    assert "key" not in " ".join(requests.columns)
    replies = enrich.enrich_points(requests, FakeTransport(), "meteo_location_id", concurrency=2)
    ok, failed = enrich.split_replies(replies.cache())
    assert sorted(r.entity_id for r in ok.collect()) == [1, 4]
    assert [r.entity_id for r in failed.collect()] == [2]
    assert json.loads(ok.filter("entity_id = 4").first().payload)["lng"] == 17.0


def test_addresses_hold_what_the_services_expect(spark):
    from datetime import date
    row = (1, "a", "POINT(15.5 45.1)", None)
    locations = spark.createDataFrame(
        [row], "meteo_location_id bigint, meteo_location_name string, meteo_coordinates_wkt string, meteo_coordinates string")
    fields = spark.createDataFrame([(1, row[2], False)], "field_id bigint, centroid_coordinates_wkt string, soil_grid_imported boolean")
    sent = lambda requests, parameters: enrich.HttpTransport("https://service", parameters).address(
        {**requests.first().asDict(), "entity_id": 1})
    properties = "&".join(f"property={p}" for p in ("bdod", "cec", "clay", "nitrogen", "phh2o", "sand", "silt", "soc"))
    soil = sent(req.soil_request_table(fields), req.SOIL_PARAMETERS)
    assert sorted(soil.split("?")[1].split("&")) == sorted(
        f"lon=15.5&lat=45.1&{properties}&depth=0-5cm&depth=0-15cm&depth=15-30cm&value=mean".split("&"))
    assert sent(req.weather_request_table(locations, date(2026, 1, 2)), req.WEATHER_PARAMETERS) == (
        "https://service?lat=45.1&lng=15.5&params=airTemperature%2Cpressure%2Chumidity%2Cprecipitation"
        "&start=2026-01-01&end=2026-01-02&source=sg")


def test_fetch_and_land_stamps_ids_and_keeps_rejects(spark):
    from datetime import date, datetime

    from agrolake.plans import zone_jobs
    from agrolake.sources.zones import Run, Zone, shared_folder

    locations = spark.createDataFrame(
        [(1, "a", "POINT(15.5 45.1)", None), (2, "b", "POINT(16 44)", None), (4, "d", "POINT(17 43)", None)],
        "meteo_location_id bigint, meteo_location_name string, meteo_coordinates_wkt string, meteo_coordinates string")
    zone = Zone(spark, shared_folder(spark, "fetch-and-land"))
    run = Run(datetime(2026, 1, 2, 1, 30))
    requests = req.weather_request_table(locations, date(2026, 1, 2))
    landed, rejected = zone_jobs.fetch_and_land(requests, FakeTransport(), "meteo_location_id", zone,
                                                "meteo_data", "meteo_data", run)
    rows = landed.collect()
    assert sorted(r.meteo_location_id for r in rows) == [1, 4]
    assert {r.created_on for r in rows} == {datetime(2026, 1, 2, 1, 30)}
    assert len({r.meteo_landing_id for r in rows}) == 2
    assert [r.entity_id for r in rejected.collect()] == [2]
