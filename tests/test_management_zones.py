"""Every position lies nearest to the mean of its own zone."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from agrolake.operators import management_zones as mz
from agrolake.plans import reports


def check(rows):
    fields = defaultdict(list)
    for r in rows:
        fields[r["field_id"]].append((r["ndvi_mean"], r["zone"]))
    for them in fields.values():
        values, zones = np.array(sorted(them)).T
        distinct = 1 + int((np.diff(values) >= 1e-9).sum())
        assert set(zones) == set(range(1, min(distinct, 3) + 1)) and (np.diff(zones) >= 0).all()
        assert not ((np.diff(values) < 1e-9) & (np.diff(zones) > 0)).any()
        off = np.abs(values[:, None] - [values[zones == z].mean() for z in sorted(set(zones))])
        own = off[np.arange(len(values)), zones.astype(int) - 1]
        assert (own <= off.min(1) + 1e-6).all()


def test_zones_of_made_up_fields(spark):
    pick = np.random.default_rng(1)
    shapes = {1: [0.5], 2: [0.1, 0.1, 0.9], 3: [0.1, 0.1 + 1e-12, 0.5, 0.9], 4: [0.0, 1.0, -1.0, 0.0], 5: pick.uniform(-1, 1, 3000),
              6: pick.normal(0.3, 0.01, 5000), 7: [0.2] * 500 + [0.2 + 1e-10, 0.3, 0.31], 8: np.r_[pick.normal(0.1, 1e-6, 3000), 0.9],
              None: [0.4, 0.6, 0.8]}
    rows = [(field, 0, i, float(v)) for field, values in shapes.items() for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "field_id long, tile_index int, pixel_index int, ndvi_mean double")
    found = mz.management_zones(frame).collect()
    assert len(found) == len(rows)
    check(found)
    assert mz.management_zones(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zones_of_landed_scenes(spark, data_dir, folder):
    found = reports.field_management_zones(spark, f"{data_dir}/{folder}").collect()
    assert found
    check(found)
