"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two close vectors have close projections on any direction. Each table cuts the space into
cells by a few coarse projections and sorts every cell along one more. There a vector looks
at the window around itself, and the projections on further directions that also fall into a
window around it are counted. Only pairs whose count reaches the number calibrated for the
wanted recall are verified by their exact cosine, so no link is false.

The number of projections per cell follows the number of vectors, and the number of tables
follows the recall, so cells stay small as the data grow. Equal vectors are one from the start. Links are
counted where a pair first meets and are never listed; what leaves a task is a count per
vector and a star per group.
"""

from __future__ import annotations

import dataclasses
import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.simhash import smallest_linked
from eventide.llm.tiles import tiled
from eventide.session import checkpoint_root

LEAST_COSINE = 0.9
RECALL = 0.97  # of pairs exactly at the least cosine; closer pairs are found more surely
CELL_WIDTH = 2.0
CELL_ROWS = 256  # unrelated vectors that a cell holds on average, at most
COUNTED = 16  # further directions on which collisions are counted
WINDOW_DEVIATIONS = 2.0  # half the window, in standard deviations of the difference of a pair at the least cosine
ROWS_AT_ONCE = 256
SEED = 11


def _normal(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2))


def same_cell(distance: float) -> float:
    """Chance that one coarse projection puts two vectors at this distance into the same cell."""
    c = CELL_WIDTH / distance
    return 1 - 2 * _normal(-c) - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


@dataclasses.dataclass(frozen=True)
class Projections:
    """Directions and limits for a number of vectors and a least cosine."""

    rows: int
    least_cosine: float

    @property
    def distance(self) -> float:
        return math.sqrt(2 - 2 * self.least_cosine)

    @property
    def window(self) -> float:
        return WINDOW_DEVIATIONS * self.distance

    @functools.cached_property
    def coarse(self) -> int:
        """Coarse projections per cell: enough that unrelated vectors (at right angles) seldom share one."""
        return max(1, math.ceil(math.log(max(1.0, self.rows / CELL_ROWS)) / -math.log(same_cell(math.sqrt(2)))))

    @functools.cached_property
    def least_count(self) -> int:
        """The largest count that a pair at the least cosine reaches with a chance of 99.5% or more."""
        hit = 1 - 2 * _normal(-WINDOW_DEVIATIONS)
        reached = 0.0
        for count in range(COUNTED, 0, -1):
            reached += math.comb(COUNTED, count) * hit**count * (1 - hit) ** (COUNTED - count)
            if reached >= 0.995:
                return count
        return 0

    @functools.cached_property
    def tables(self) -> int:
        found = same_cell(self.distance) ** self.coarse * (1 - 2 * _normal(-WINDOW_DEVIATIONS))
        return math.ceil(math.log(1 - RECALL) / math.log(1 - found))

    def project(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For unit vectors: the cell in each table (as a hash), the place along each table's sorted direction, the counted projections."""
        random = np.random.default_rng([SEED, unit.shape[1]])
        directions = random.normal(size=(unit.shape[1], self.tables * (self.coarse + 1) + COUNTED))
        shifts = random.uniform(0, CELL_WIDTH, self.tables * self.coarse)
        factors = random.integers(1, 2**62, self.coarse, dtype=np.int64) | 1
        # in a fixed order of additions, so that a vector gets the same cells in every task
        values = np.einsum("ij,jk->ik", unit, directions, optimize=False)
        cut = self.tables * self.coarse
        cells = np.floor((values[:, :cut] + shifts) / CELL_WIDTH).astype(np.int64).reshape(-1, self.tables, self.coarse)
        return (cells * factors).sum(axis=2), values[:, cut : cut + self.tables], values[:, cut + self.tables :]


def _unit(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def compare_cell(group: pa.Table, plan: Projections) -> pa.Table:
    """Rows (a, b, n) for one table's cell: vector ``a`` gained ``n`` links here and hangs on ``b``."""
    table, size = group["table"][0].as_py(), group["size"][0].as_py()
    node, copies, own = (group[c].to_numpy() for c in ("node", "copies", "own"))
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    unit = _unit(group["vector"], size)
    cells, places, counted = plan.project(unit)
    order = np.argsort(places[:, table], kind="stable")
    node, copies, own, unit, cells, places, counted = (x[order] for x in (node, copies, own, unit, cells, places, counted))
    ends = np.searchsorted(places[:, table], places[:, table] + plan.window, side="right")
    links, found_i, found_j = np.zeros(len(node), np.int64), [], []
    for begin in range(0, len(node), ROWS_AT_ONCE):
        stop = min(begin + ROWS_AT_ONCE, len(node))
        rows, columns = np.arange(begin, stop)[:, None], np.arange(begin, ends[stop - 1])[None, :]
        candidate = (columns > rows) & (columns < ends[begin:stop, None])
        if low != high:  # pairs within one tile meet elsewhere
            candidate &= own[rows] != own[columns]
        hits = np.zeros(candidate.shape, np.int8)
        for k in range(COUNTED):
            hits += np.abs(counted[begin:stop, k, None] - counted[None, begin : ends[stop - 1], k]) <= plan.window
        i, j = np.nonzero(candidate & (hits >= plan.least_count))
        i, j = i + begin, j + begin
        close = np.einsum("ij,ij->i", unit[i], unit[j]) >= plan.least_cosine
        i, j = i[close], j[close]
        # a pair counts in the first table where it meets
        met = (cells[i, :table] == cells[j, :table]) & (np.abs(places[i, :table] - places[j, :table]) <= plan.window)
        first = ~met.any(axis=1)
        i, j = i[first], j[first]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        found_i.append(i)
        found_j.append(j)
    root = smallest_linked(len(node), np.concatenate(found_i), np.concatenate(found_j))
    linked = links > 0
    return pa.table({"a": node[linked], "b": node[root[linked]], "n": links[linked]})


def similar_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors found with a cosine of at least ``least_cosine``,
    repeated ones each; ``component_id`` is the smallest vec_id reachable over such links, and
    ``kept`` marks the vector with that id. Vectors that are null, empty or zero, or that hold
    nulls or non-finite numbers, link with nothing, and vectors of different lengths don't
    link. Rows without vec_id take no part: no links, a null component, not kept.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = (
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector")).checkpoint()
    )
    plan = Projections(distinct.count(), least_cosine)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = plan.project(_unit(part.column("vector"), size))[0]
                for table in range(plan.tables):
                    yield pa.record_batch(
                        [*part.columns, pa.array(np.full(len(keys), table, np.int32)), pa.array(keys[:, table])], names=[*part.schema.names, "table", "cell"]
                    )

    keys = ["size", "table", "cell"]
    placed = distinct.mapInArrow(cells, "vector array<double>, node long, copies long, size int, table int, cell long")
    found = (
        tiled(placed, keys, F.col("node")).groupBy(*keys, "low", "high")
        .applyInArrow(lambda group: compare_cell(group, plan), "a long, b long, n long").checkpoint()
    )
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    described = (
        distinct.join(counts, "node", "left").join(connected_components(found.select("a", "b")), "node", "left")
        .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(described, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def run_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all embeddings by a cosine of 0.9 or more."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
