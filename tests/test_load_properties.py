"""Properties of the loads on generated rows: a rerun adds nothing, nothing is updated."""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from agrolake.plans import catalog, zone_jobs
from agrolake.sources import tables as T
from agrolake.sources.zones import Run, Zone, shared_folder

rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 30)), st.text(max_size=3)), max_size=40)


@settings(max_examples=5, deadline=None)
@given(prior=rows, source=rows)
def test_replica_rerun_adds_nothing_and_keeps_prior_rows(spark, prior, source):
    zone = Zone(spark, shared_folder(spark, "replica-property"))
    spec = catalog.Replica("crops", "crops", "crop_id", T.CROPS)
    prior_df = spark.createDataFrame(prior, T.CROPS)
    zone.replace("crops", prior_df, T.CROPS, Run(datetime(2000, 1, 1)).next_entry())
    src = spark.createDataFrame(source, T.CROPS)
    first = zone_jobs.replicate(src, zone, spec, Run(datetime(2025, 1, 1)))
    prior_keys = {k for k, _ in prior if k is not None}
    expected = [(k, n) for k, n in source if k is None or k not in prior_keys]
    assert sorted(map(tuple, first.collect()), key=str) == sorted(expected, key=str)
    second = zone_jobs.replicate(src, zone, spec, Run(datetime(2025, 1, 2)))
    # NULL keys never match a replica key, so only they pass again.
    assert all(r.crop_id is None for r in second.collect())
    table = zone.read("crops", T.CROPS).collect()
    for k, n in prior:
        if k is not None:
            assert (k, n) in {tuple(r) for r in table}
