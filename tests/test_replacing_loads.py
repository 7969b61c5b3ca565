"""Loads that replace what changed: keyed tables, scenes delivered again, logged requests, synced replicas."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from agrolake.operators import vegetation
from agrolake.plans import farm_sync, scene_renewal, soil_requests
from agrolake.plans.catalog import Replica
from agrolake.plans.zone_jobs import Lake
from agrolake.sources import tables as T
from agrolake.sources.enrich import enrich_points
from agrolake.sources.keyed import KeyedTable
from agrolake.sources.tables import read_source
from agrolake.sources.zones import Run, shared_folder

PAIRS = T.schema("name string, value int")


def day(n):
    return Run(datetime(2026, 1, n))


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_rows_are_replaced_by_key(spark):
    zone = Lake(spark, shared_folder(spark, "keyed")).raw
    table = KeyedTable(zone, "pairs", PAIRS, "name")
    rows = lambda *pairs: spark.createDataFrame(pairs, PAIRS)
    assert table.read().count() == 0
    table.put(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)), day(1))
    table.put(rows(("a", 5)), day(2))
    table.put(rows(("a", 6), ("c", 7)), day(3))
    table.put(rows(("a", 6), ("c", 7)), day(3))  # the same run once more
    now = Counter([("a", 6), ("b", 3), (None, 4), ("c", 7)])
    assert counted(table.read()) == now
    zone.append("pairs", rows(("b", 9)).withColumn("batch_id", F.lit("x")), table._stored, day(4).next_entry())  # broke off
    assert counted(table.read()) == now
    table.compact(day(5))
    assert counted(table.read()) == now
    table.put(rows(("b", 8)), day(6))
    assert counted(table.read()) == now - Counter([("b", 3)]) + Counter([("b", 8)])


def test_only_replaced_scenes_are_renewed(spark, sf_small):
    catalogue, tiles, sidecars = (read_source(spark, sf_small, n) for n in ("satellite_metadata", "scene_tiles", "scene_sidecars"))
    lake = Lake(spark, shared_folder(spark, "renewal"))
    index = scene_renewal.scene_index(lake)
    values = lambda df: counted(df.select("field_id", "interval_to", "sample_count", F.round("indices_ndvi_mean", 9)))
    want = values(vegetation.vegetation_indices(catalogue, tiles, sidecars, datetime(2026, 1, 1))[0])
    path = (catalogue.join(tiles.filter(F.exists("b4", lambda x: x > 0)), "image_path", "left_semi")
            .join(sidecars, F.col("response_meta_path") == F.col("meta_path"), "left_semi").agg(F.min("image_path")).first()[0])
    darker = tiles.withColumn("b4", F.when(F.col("image_path") == path, F.transform("b4", lambda x: x / 2)).otherwise(F.col("b4")))

    scene_renewal.renew_scenes(catalogue, darker, sidecars, lake, day(1))
    old = index.read()
    assert values(old) != want
    as_null = tiles.withColumn("b8", F.transform("b8", lambda x: F.when(~F.isnan(x), x)))
    assert counted(scene_renewal.renew_scenes(catalogue, as_null, sidecars, lake, day(2))) == Counter([(path,)])
    assert values(index.read()) == want
    untouched = old.join(index.read(), index.schema.fieldNames()[:2], "left_semi").count()
    assert 0 < untouched < old.count()
    assert scene_renewal.renew_scenes(catalogue, tiles, sidecars, lake, day(3)).count() == 0
    assert values(index.read()) == want
    assert scene_renewal.scene_archive(lake).read().count() == tiles.count()


def test_catalogue_rows_that_come_after_their_image_are_indexed(spark, sf_small):
    catalogue, tiles, sidecars = (read_source(spark, sf_small, n) for n in ("satellite_metadata", "scene_tiles", "scene_sidecars"))
    lake = Lake(spark, shared_folder(spark, "late-rows"))
    scene_renewal.renew_scenes(catalogue.limit(0), tiles, sidecars, lake, day(1))
    assert scene_renewal.renew_scenes(catalogue, tiles.limit(0), sidecars, lake, day(2)).count() == 0
    want = vegetation.vegetation_indices(catalogue, tiles, sidecars, datetime(2026, 1, 1))[0]
    assert scene_renewal.scene_index(lake).read().count() == want.count() > 0


LAYERS = '{"properties": {"layers": [{"name": "clay"}]}}'


def test_answered_fields_are_not_asked_again(spark):
    # Made-up fields; field 3 gets an empty list, field 4 an error, and field 6 has no point.
    fields = spark.createDataFrame([(i, "POINT(16.1 45.8)" if i < 6 else "none", False) for i in range(1, 7)],
                                   "field_id long, centroid_coordinates_wkt string, soil_grid_imported boolean")

    def reply(request):
        if request["field_id"] == 4:
            raise OSError("no answer")
        return '{"properties": {"layers": []}}' if request["field_id"] == 3 else LAYERS

    lake, waves = Lake(spark, shared_folder(spark, "request-log")), []

    def ask(points):
        waves.append(sorted(r["field_id"] for r in points.collect()))
        return enrich_points(points, reply, "field_id", 2)

    def breaks_off(points):
        if any(waves):
            raise ConnectionError("the run broke off")
        return ask(points)

    with pytest.raises(ConnectionError):
        soil_requests.fetch_open_soil(fields, breaks_off, lake, day(1), wave=1)
    first = sorted(sum(waves, []))
    assert 0 < len(first) < 5
    waves.clear()
    soil_requests.fetch_open_soil(fields, ask, lake, day(1), wave=2)
    assert sorted(first + sum(waves, [])) == [1, 2, 3, 4, 5]  # the repeated run asks only what it had not asked
    landed = lambda: sorted(r["field_id"] for r in lake.landing.read("soil_data", T.LANDING_SOIL).collect())
    assert landed() == [1, 2, 5]
    waves.clear()
    assert soil_requests.fetch_open_soil(fields, ask, lake, day(2)).count() == 0
    assert waves == [[3, 4]] and landed() == [1, 2, 5]
    assert soil_requests.request_log(lake).count() == 7


@pytest.mark.parametrize("payload, good", [
    (LAYERS, True), ('{"properties": {"layers": []}}', False), ('{"properties": {"layers": "[1]"}}', False),
    ('{"error": "busy"}', False), ("[]", False), ("", False), (None, False)])
def test_answers_hold_layers(spark, payload, good):
    row = spark.createDataFrame([(payload,)], "payload string").select(soil_requests.has_layers(F.col("payload"))).first()
    assert row[0] is good


def test_replicas_follow_updates_and_deletions(spark):
    spec = Replica("crops", "crops", "crop_id", T.CROPS)
    zone = Lake(spark, shared_folder(spark, "sync")).exploration
    crops = lambda *rows: spark.createDataFrame(rows, T.CROPS)
    zone.append("crops", crops((1, "Wheat"), (2, None), (3, "Oats"), (4, "Rye")), T.CROPS, day(1).next_entry())
    source = crops((1, "wheat"), (2, None), (3, "Oats"), (5, "Maize"))
    changes = lambda run: counted(farm_sync.sync_replica(source, zone, spec, run).select("crop_id", "change", "changed_columns"))
    zone.append("crops_history", crops((3, "Oats")).withColumns({"change": F.lit("delete"), "replaced_on": F.lit(None)}),
                farm_sync._history_schema(spec), day(2).next_entry())  # a run that broke off before its snapshot
    assert changes(day(3)) == Counter([(1, "update", 1), (4, "delete", None), (5, "insert", None)])
    assert counted(zone.read("crops", T.CROPS)) == counted(source)
    assert counted(farm_sync.replica_history(zone, spec).drop("replaced_on")) == Counter([(1, "Wheat", "update"), (4, "Rye", "delete")])
    assert changes(day(4)) == Counter()
    assert len(zone.entries("crops")) == 2
