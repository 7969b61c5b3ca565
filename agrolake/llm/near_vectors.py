"""Groups of near-equal vectors by lattice hashing.

A table projects unit vectors to eight random directions and decodes the result to the
nearest point of the E8 lattice, whose cells are rounder than those of a grid, so near
vectors share a cell more often. A vector is filed under its own cell and looks into the
neighbouring cells it lies closest to; two vectors meet where one's own cell is among the
other's. Every pair that meets is verified by its exact cosine.

Equal vectors are compared once. A crowded cell is cut into blocks, and every two blocks
meet in a task of their own. Tasks return counts and the members of each connected part,
never pairs. A pair that meets in several cells counts in the first one only.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm.near_duplicates import connected
from agrolake.llm.neighbours import usable
from agrolake.llm.shared import stored

COSINE = 0.9
TABLES = 5
# Neighbouring cells that a vector looks into, per table.
PROBES = 4
# With larger cells more pairs meet. At 1.5 a table misses 0.43 of the pairs at cosine 0.9, five tables 0.014.
CELL_SIZE = 1.5
BLOCK = 1_500

# Steps from an E8 point to its 240 nearest neighbours.
NEIGHBOURS = np.array([
    *([s * (k == i) + t * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)),
    *(signs for signs in product((0.5, -0.5), repeat=8) if np.prod(np.sign(signs)) > 0)], float)


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest point with whole coordinates of even sum."""
    near = np.rint(x)
    off = x - near
    rows = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(off[rows]).argmax(1)
    near[rows, worst] += np.where(off[rows, worst] >= 0, 1, -1)
    return near


def lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point: whole coordinates of even sum, or all of them shifted by a half."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(unit: np.ndarray) -> np.ndarray:
    """Cell numbers of unit vectors by table; the first of each table is the vector's own cell."""
    found = np.empty((len(unit), TABLES, 1 + PROBES), np.int64)
    for table in range(TABLES):
        pick = np.random.default_rng([13, table])
        at = unit @ pick.normal(size=(unit.shape[1], 8)) / CELL_SIZE + pick.random(8)
        own = lattice_point(at)
        closest = np.argsort(-(at - own) @ NEIGHBOURS.T, axis=1, kind="stable")[:, :PROBES]
        points = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[closest]], axis=1)
        # Coordinates of unit vectors are small: a byte holds twice each of them.
        whole = (np.rint(2 * points).astype(np.int64) + 128) & 255
        found[:, table] = (whole << np.arange(0, 64, 8)).sum(-1)
    return found


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length scaled to length one, in double precision."""
    stack = np.stack(vectors.to_numpy()).astype(float)
    stack /= np.abs(stack).max(1, keepdims=True)  # keeps squares of very large and small values finite
    return stack / np.linalg.norm(stack, axis=1, keepdims=True)


def _filed(frames):
    for frame in frames:
        for _, part in frame.groupby(frame["embedding"].map(len)):
            cells = lattice_cells(unit_vectors(part["embedding"]))
            for table in range(TABLES):
                for probe in range(1 + PROBES):
                    yield pd.DataFrame({"id": part["id"], "copies": part["copies"], "embedding": part["embedding"],
                                        "size": part["embedding"].map(len), "place": table,
                                        "cell": cells[:, table, probe], "own": probe == 0})


def _links(cosine: float):
    def of_cell(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, table, cell, low, high = key
        nothing = pd.DataFrame({"id": [], "root": [], "links": []})
        own, block = frame["own"].to_numpy(), frame["block"].to_numpy()
        if not own.any() or len(frame) < 2:
            return nothing
        unit = unit_vectors(frame["embedding"])
        near = np.zeros((len(frame), len(frame)), bool)
        near[own] = unit[own] @ unit.T >= cosine
        near |= near.T
        near &= (block[:, None] != block) | (low == high)
        np.fill_diagonal(near, False)
        at = np.flatnonzero(near.any(0))
        if not len(at):
            return nothing
        near, cells = near[np.ix_(at, at)], lattice_cells(unit[at])
        met = np.zeros_like(near)
        for earlier in range(table):
            for probe in range(1 + PROBES):
                met |= cells[:, earlier, 0][:, None] == cells[:, earlier, probe]
        met |= met.T
        # In one table two vectors can meet in the own cells of both; the smaller number counts.
        for probe in range(1, 1 + PROBES):
            other = cells[:, table, 0]
            both = (other[:, None] == cells[:, table, probe]) & (other[:, None] < cell)
            met |= both | both.T
        copies = frame["copies"].to_numpy()[at]
        links = (near & ~met) @ copies
        ids = frame["id"].to_numpy()[at]
        root = ids.copy()
        while True:  # the smallest id spreads along links
            least = np.minimum(root, np.where(near, root, ids.max()).min(1))
            if (least == root).all():
                return pd.DataFrame({"id": ids, "root": root, "links": links})
            root = least
    return of_cell


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other rows found at ``cosine`` or more, ``component_id`` is the
    smallest vec_id reachable over such links and ``kept`` marks the row with that id.
    Vectors of different lengths don't link, nor do those that are null, zero or hold a null
    or non-finite component, nor rows without a vec_id. Repeated rows link like any equal
    vectors. An empty table gives no rows.
    """
    sound = stored(usable(vectors.select("vec_id", "embedding")).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    # Two different vectors may have the same smallest vec_id if ids repeat, so they are numbered by their content.
    sound = stored(sound.select(F.xxhash64("embedding", "id").alias("node"), "*"), "numbered-vectors")
    filed = sound.select(F.col("node").alias("id"), "copies", "embedding").mapInPandas(
        _filed, "id long, copies long, embedding array<double>, size int, place int, cell long, own boolean")
    filed = stored(filed, "lattice-cells")
    keys = ["size", "place", "cell"]
    crowded = filed.groupBy(*keys).agg(F.count("*").alias("n"), F.bool_or("own").alias("used")).where("used and n > 1")
    dealt = filed.join(crowded.select(*keys, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), keys)
    dealt = dealt.withColumn("block", F.pmod(F.hash("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = stored(dealt.select(*keys, "low", "high", "id", "copies", "embedding", "own", "block").groupBy(
        *keys, "low", "high").applyInPandas(_links(cosine), "id long, root long, links long"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected(found.where("id <> root").select(F.col("id").alias("u"), F.col("root").alias("v")).distinct())
    placed = sound.join(counts.withColumnRenamed("id", "node"), "node", "left").join(roots, "node", "left")
    placed = stored(placed.select("embedding", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                                  F.coalesce("root", "node").alias("root")), "placed-vectors")
    smallest = placed.groupBy("root").agg(F.min("id").alias("component"))
    groups = placed.join(smallest, "root").select("embedding", "links", "component")
    rows = vectors.select("vec_id", "embedding")
    joined = rows.withColumn("named", F.when(F.col("vec_id").isNotNull(), F.col("embedding"))).join(
        groups.withColumnRenamed("embedding", "named"), "named", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors linked at a cosine of 0.9 or more."""
    return near_vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
