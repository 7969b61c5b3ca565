"""Scene images and sidecars read from files into tiles and text."""

from __future__ import annotations

import json
import os
import tempfile

import numpy as np

from agrolake.operators import vegetation
from agrolake.sources.scene_files import scan_raster_bands, scan_sidecars


def test_raster_round_trip_and_statistics(spark):
    folder = tempfile.mkdtemp(prefix="scenes-")
    rng = np.random.default_rng(7)
    # Reflectance bands made up for the test, with a no-data corner.
    stack = rng.uniform(0.0, 0.6, size=(2, 40, 70)).astype(np.float32)
    stack[:, :5, :5] = np.nan
    os.makedirs(f"{folder}/landing/f1")
    np.save(f"{folder}/landing/f1/scene.npy", stack)
    with open(f"{folder}/landing/f1/request.json", "w") as fh:
        json.dump({"request": {"payload": {"input": {"data": []}}}}, fh, indent=2)

    tiles = scan_raster_bands(spark, folder, tile=32)
    rows = tiles.collect()
    assert len(rows) == 2 * 3
    assert sum(len(r.b4) for r in rows) == 40 * 70
    rebuilt = np.full((40, 70), np.nan, dtype=np.float32)
    for r in rows:
        top, left = (r.tile_index // 3) * 32, (r.tile_index % 3) * 32
        rebuilt[top:top + r.tile_height, left:left + r.tile_width] = np.array(r.b4, dtype=np.float32).reshape(
            r.tile_height, r.tile_width)
    assert np.array_equal(rebuilt, stack[0], equal_nan=True)

    stats = vegetation.scene_statistics(tiles).first()
    b4, b8 = stack[0].astype(np.float64), stack[1].astype(np.float64)
    nd = (b8 - b4) / (b8 + b4)
    nd = nd[~np.isnan(nd)]
    assert np.isclose(stats.indices_ndvi_mean, nd.mean()) and np.isclose(stats.indices_ndvi_stdev, nd.std())
    assert stats.no_data_count == 2 * 25

    sidecars = scan_sidecars(spark, folder).collect()
    assert len(sidecars) == 1 and sidecars[0].meta_path.endswith("landing/f1/request.json")
    assert json.loads(sidecars[0].content)["request"]["payload"]["input"]["data"] == []
