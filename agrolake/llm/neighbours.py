"""Nearest vectors by multi-probe p-stable hashing.

Vectors are scaled to length one, so the largest cosine is the smallest distance. A table
hashes a vector to the cells of a few random projections. Near vectors fall into the
query's cell or one beside it; how likely each of these is at a given distance follows
from where in its cell the query lies. A query visits cells from the likeliest down until
the chance of having met a neighbour at that distance reaches ``SUCCESS``. The candidates
of all tables are merged and ranked by their exact cosine. A query whose candidates turn out
to be further off than expected goes on to the cells that matter at their distance.

Rows and queries are dealt into blocks of bounded size and every query block meets every
row block, so one frequent vector or crowded cell never gathers in one task. Each block
finds its own nearest, and the best of all blocks are the answer.
"""

from __future__ import annotations

from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
TABLES = 2
PROJECTIONS = 5
CELL_WIDTH = 1.5
# Chance, per table, of meeting a neighbour as far as the furthest one wanted.
SUCCESS = 0.85

_normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))), otypes=[float])
# The normal distribution's values on a grid, for quick look-up.
_GRID = np.linspace(-8, 8, 4001)
_BELOW = _normal(_GRID)


def _cells(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell numbers of unit vectors in a table, and the place within each cell (0 to 1)."""
    random = np.random.default_rng([11, table])
    directions = random.normal(size=(vectors.shape[1], PROJECTIONS))
    at = vectors @ directions / CELL_WIDTH + random.uniform(size=PROJECTIONS)
    return np.floor(at).astype(np.int64), at % 1


def _probes(place: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell steps in order of the chance that a vector at ``distance`` lies there, and each query's number of them."""
    steps = np.arange(-2, 3)
    spread = np.maximum(distance, 1e-3)[:, None, None] / CELL_WIDTH
    edge = (steps[None, None, :] - place[:, :, None]) / spread
    chance = np.interp(edge + 1 / spread, _GRID, _BELOW) - np.interp(edge, _GRID, _BELOW)
    together = chance[:, 0]
    for i in range(1, PROJECTIONS):
        together = (together[:, :, None] * chance[:, i][:, None, :]).reshape(len(place), -1)
    order = np.argsort(-together, axis=1)
    reached = np.cumsum(np.take_along_axis(together, order, 1), axis=1)
    moves = np.stack(np.meshgrid(*[steps] * PROJECTIONS, indexing="ij"), -1).reshape(-1, PROJECTIONS)
    return order, np.minimum((reached < SUCCESS).sum(1) + 1, order.shape[1]), moves


class _Table:
    """Rows and queries of a block, filed in the cells of one hash table."""

    def __init__(self, rows: np.ndarray, queries: np.ndarray, number: int):
        cells, _ = _cells(rows, number)
        own, self.place = _cells(queries, number)
        self.low, self.size = cells.min(0), np.ptp(cells, 0) + 1
        self.scale = np.cumprod(np.r_[1, self.size[:-1]])
        self.own = own - self.low
        self.used, self.cell_of = np.unique((cells - self.low) @ self.scale, return_inverse=True)

    def visit(self, which: np.ndarray, distance: np.ndarray, met: np.ndarray) -> None:
        """Mark in ``met`` the rows of the cells that the given queries visit for neighbours at ``distance``."""
        order, number, moves = _probes(self.place[which], distance)
        for i, q in enumerate(which):
            cells = self.own[q] + moves[order[i, :number[i]]]
            cells = cells[((cells >= 0) & (cells < self.size)).all(1)] @ self.scale
            met[q] |= np.isin(self.used, cells)[self.cell_of]


def block_neighbours(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int,
                     distance: float, share: int | None = None):
    """(query, row, cosine) of each query's ``k`` best candidates in a block; ids tell a query from its own row.

    Neighbours are first looked for at ``distance``. A query that finds its ``share``-th best
    (the ``k``-th, if not given) further off, as an outlier does, visits cells again for that
    distance. Where it lies beyond a cell's width, or fewer than that were met, all rows of
    the block are ranked.
    """
    share = share or k
    unit_rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    met = np.zeros((len(queries), len(rows)), bool)
    tables = [_Table(unit_rows, unit_queries, number) for number in range(TABLES)]

    def best(q: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(met[q] & (row_ids != query_ids[q]))
        cosine = unit_rows[at] @ unit_queries[q]
        first = np.lexsort((row_ids[at], -cosine))[:k]
        return row_ids[at[first]], cosine[first]

    for table in tables:
        table.visit(np.arange(len(queries)), np.full(len(queries), distance), met)
    found = [best(q) for q in range(len(queries))]
    reach = np.array([np.sqrt(max(2 - 2 * cosine[share - 1], 0)) if len(cosine) >= share else np.inf
                      for _, cosine in found])
    met[reach > CELL_WIDTH] = True
    again = np.flatnonzero((reach > distance) & (reach <= CELL_WIDTH))
    for table in tables if len(again) else []:
        table.visit(again, reach[again], met)
    for q in np.flatnonzero(reach > distance):
        found[q] = best(q)
    for q, (ids, cosine) in zip(query_ids, found):
        yield from zip([q] * len(ids), ids, cosine)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose id is given and whose vector is neither null nor zero and has only finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where("vec_id is not null and embedding is not null").where(~bad).where(
        F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each of ``queries`` by cosine, ties to the smaller vec_id.

    Both have vec_id and embedding. A row is no neighbour of the query with its own id. Of
    repeated ids one row counts; vectors of another length than the query's are not compared.
    """
    rows = usable(vectors).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_rows, n_asked = rows.count(), asked.count()
    row_blocks, query_blocks = -(-n_rows // ROWS_PER_BLOCK) or 1, -(-n_asked // QUERIES_PER_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    size = F.size("embedding")
    left = asked.withColumn("q", dealt(query_blocks)).withColumn("r", every(row_blocks)).withColumn("size", size)
    right = rows.withColumn("r", dealt(row_blocks)).withColumn("q", every(query_blocks)).withColumn("size", size)
    # With more rows the nearest are nearer; random directions bound how far they can be.
    width = rows.agg(F.max(size)).first()[0] or 1
    tail = np.sqrt(2 * np.log(max(n_rows / max(k, 1), 2)) / width)
    distance = float(np.sqrt(max(2 - 2 * 0.9 * tail, 0.1)))
    share = min(k, k // row_blocks + 2)  # rows are dealt evenly, so a block holds about so many of the nearest

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stack = lambda frame: np.stack(frame["embedding"].to_numpy()).astype(float)
        found = block_neighbours(stack(asked), asked["vec_id"].to_numpy(), stack(rows), rows["vec_id"].to_numpy(), k,
                                 distance, share)
        return pd.DataFrame(list(found), columns=["query_id", "vec_id", "score"])

    keys = ["q", "r", "size"]
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
