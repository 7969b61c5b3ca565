"""Groups of near-equal vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from agrolake.llm import near_vectors


def expected(table, cosine):
    good = [i for i, (vec_id, v) in enumerate(table) if vec_id is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    root, links = {i: i for i in range(len(table))}, [0] * len(table)
    for size in {len(table[i][1]) for i in good}:
        part = [i for i in good if len(table[i][1]) == size]
        unit = np.array([table[i][1] for i in part])
        unit /= np.abs(unit).max(1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        near = unit @ unit.T >= cosine
        for a, i in enumerate(part):
            links[i] = int(near[a].sum()) - 1
        changed = True
        while changed:
            changed = False
            for a, i in enumerate(part):
                least = min((root[part[b]] for b in np.flatnonzero(near[a])), key=lambda r: (table[r][0], r))
                changed |= least != root[i]
                root[i] = least
    return sorted(((vec_id, links[i], table[root[i]][0]) for i, (vec_id, _) in enumerate(table)), key=str)


@pytest.mark.parametrize("block", [1500, 40])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(60, 32))
    near = lambda centre, n, off: [centre + off * pick.normal(size=32) for _ in range(n)]
    table = [v for c in centres for v in near(c, 3, 0.1)] + near(centres[0], 250, 0.15) + list(pick.normal(size=(700, 32)))
    table = [(int(i), v.tolist()) for i, v in zip(pick.permutation(len(table)), table)]
    table += [(i, table[5][1]) for i in range(2000, 2040)] + [table[9], table[9]]
    table += [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [None] * 32), (None, table[5][1]),
              (3004, [1.0, 2.0]), (3005, [2e200, 4e200]), (3006, []), (table[7][0], [-x for x in table[7][1]])]
    frame = spark.createDataFrame([(*row, 1, 2) for row in table], "vec_id long, embedding array<double>, block int, id int")
    found = near_vectors.near_vector_groups(frame).collect()
    assert sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in found), key=str) == expected(table, 0.9)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert near_vectors.near_vector_groups(frame.limit(0)).count() == 0


def test_pairs_at_the_limit_are_found():
    pick = np.random.default_rng(5)
    a = pick.normal(size=(3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = pick.normal(size=a.shape)
    side -= (side * a).sum(1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(0.19) * side / np.linalg.norm(side, axis=1, keepdims=True)
    one, two = near_vectors.lattice_cells(a), near_vectors.lattice_cells(b)
    met = (one[:, :, :1] == two).any((1, 2)) | (two[:, :, :1] == one).any((1, 2))
    assert met.mean() > 0.95


def test_lattice_points_are_nearest():
    x = np.random.default_rng(6).normal(size=(500, 8)) * 2
    points = near_vectors.lattice_point(x)
    around = points[:, None] + near_vectors.NEIGHBOURS
    assert (((x - points) ** 2).sum(1)[:, None] <= ((x[:, None] - around) ** 2).sum(2) + 1e-9).all()
    doubled = np.rint(2 * points).astype(int)
    assert ((doubled % 2 == doubled[:, :1] % 2).all(1) & (points.sum(1) % 2 == 0)).all()
