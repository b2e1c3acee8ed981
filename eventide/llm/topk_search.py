"""Exact top-k inner products by a join over Voronoi cells.

Pivots divide queries and data into cells. From a cell's summary (its size and how far its
vectors lie from the pivot) and a few vectors near the pivots follows a score that the k-th
answer of every query in a cell reaches for certain. A data vector is sent to a group of
queries only if its best possible score there reaches that bound. Large groups and cells are
cut into parts of bounded size; each part of a group solves each part of the data that was
sent to it exactly, and the answers are merged.

Vectors are compared by their components in 64ths, rounded down, so scores are integers and
ties are real.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

TOP = 20
QUERY_EVERY = 20
UNITS = 64.0
CELL_ROWS = 8192  # vectors per cell that the number of pivots aims at, and about the most queries and the most data solved in one task
MOST_PIVOTS = 512  # pivots and witnesses pass through the driver
WITNESSES = 2048  # data vectors that prove lower bounds
QUERIES_AT_ONCE = 256


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows filled up with zeros to one width."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat, sizes = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest pivot and the distance to it, rounded up a little."""
    squares = (points**2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots**2).sum(1)
    cell = squares.argmin(1)
    return cell, np.linalg.norm(points - pivots[cell], axis=1) * (1 + 1e-9) + 1e-6


def best_of_group(queries: pa.Table, data: pa.Table, width: int, top: int) -> pa.Table:
    """The ``top`` best data vectors for each query, among those given; ties go to the smaller id."""
    names = ["query_id", "vec_id", "score"]
    if not queries.num_rows or not data.num_rows:
        return pa.table([pa.array([], pa.int64())] * 3, names=names)
    ids = data["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, points = ids[order], _matrix(data["vector"], width)[order]
    query_ids, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"], width)
    parts = []
    for begin in range(0, len(query_ids), QUERIES_AT_ONCE):
        own = query_ids[begin : begin + QUERIES_AT_ONCE]
        scores = wanted[begin : begin + QUERIES_AT_ONCE] @ points.T
        scores[own[:, None] == ids] = -np.inf
        if scores.shape[1] > top:  # everything above the k-th score, and the ties on it
            least = np.partition(scores, -top, axis=1)[:, -top]
        else:
            least = np.full(len(own), -np.inf)
        i, j = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        score = scores[i, j]
        ranked = np.lexsort((j, -score, i))
        i, j, score = i[ranked], j[ranked], score[ranked]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        i, j, score = i[place < top], j[place < top], score[place < top]
        parts.append(pa.table([own[i], ids[j], score.astype(np.int64)], names=names))
    return pa.concat_tables(parts)


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """For each row of ``queries`` its ``top`` rows of ``vectors`` by inner product: (query_id, rank, vec_id, score).

    Both have vec_id and embedding. Components are rounded down to 64ths and counted in
    them. A query never finds rows with its own vec_id; equal scores go to the smaller vec_id;
    fewer candidates give fewer rows. Rows without vec_id, and vectors that are null or hold
    nulls or non-finite numbers, take no part. A shorter vector counts as filled up with zeros.
    Repeated data rows are answers each; repeated queries are asked once. Scores are exact up to 2^53.
    """
    checkpoint_root(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & fine).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * UNITS).cast("double")).alias("vector")
        )

    data, asked = usable(vectors), usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    width, rows = data.agg(F.max(F.size("vector")), F.count("*")).first()
    width = max(width or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(WITNESSES).collect()
    witnesses = _matrix(pa.array([r.vector for r in sample], pa.list_(pa.float64())), width)
    pivots = witnesses[: min(MOST_PIVOTS, -(-rows // CELL_ROWS))] if rows else np.zeros((1, width))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = nearest_pivot(_matrix(batch.column(1), width), pivots)
            yield pa.record_batch([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far)], names=["vec_id", "vector", "cell", "far"])

    columns = "vec_id long, vector array<double>, cell int, far double"
    asked = asked.mapInArrow(assign, columns).checkpoint()
    groups = {r.cell: (r.rows, r.far) for r in asked.groupBy("cell").agg(F.count("*").alias("rows"), F.max("far").alias("far")).collect()}
    cells = {r.cell: r.rows for r in data.mapInArrow(assign, columns).groupBy("cell").agg(F.count("*").alias("rows")).collect()}
    # q.y = g.y + (q - g).y lies within far * |y| of g.y, for any query q of the group around pivot g
    bounds = {}
    for group, (_, far) in groups.items():
        sure = np.sort(witnesses @ pivots[group] - far * np.linalg.norm(witnesses, axis=1))[::-1]
        bounds[group] = sure[top] - 1e-3 if len(sure) > top else -np.inf  # one more than asked for: a query isn't its own answer

    def needed(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each part of a query group the positions of the vectors it needs, with their cells and the parts of those."""
        points = _matrix(batch.column(1), width)
        size, cell = np.linalg.norm(points, axis=1), nearest_pivot(points, pivots)[0]
        part = batch.column(0).to_numpy() % np.array([-(-cells.get(c, 1) // CELL_ROWS) for c in range(len(pivots))])[cell]
        for group, (members, far) in groups.items():
            rows = np.flatnonzero(points @ pivots[group] + far * size + 1e-3 >= bounds[group])
            for share in range(-(-members // CELL_ROWS)):
                yield group, share, rows, cell[rows].astype(np.int32), part[rows]

    keys = ["group", "share", "cell", "part"]

    def placed(group: int, share: int, cell: np.ndarray, part: np.ndarray) -> list[pa.Array]:
        return [pa.array(np.full(len(cell), group, np.int32)), pa.array(np.full(len(cell), share, np.int32)), pa.array(cell), pa.array(part)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, share, rows, cell, part in needed(batch):
                yield pa.record_batch([*batch.take(pa.array(rows)).columns, *placed(group, share, cell, part)], names=["vec_id", "vector", *keys])

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, share, _, cell, part in needed(batch):
                cell, part = np.unique(np.stack([cell.astype(np.int64), part]), axis=1)
                yield pa.record_batch(placed(group, share, cell.astype(np.int32), part), names=keys)

    places = "group int, share int, cell int, part long"
    sent = data.mapInArrow(send, f"vec_id long, vector array<double>, {places}")
    reached = data.mapInArrow(reach, places).distinct()
    shares = F.lit(1)
    for group, (members, _) in groups.items():
        if members > CELL_ROWS:
            shares = F.when(F.col("cell") == group, F.lit(-(-members // CELL_ROWS))).otherwise(shares)
    dealt = asked.select("vec_id", "vector", F.col("cell").alias("group"), F.pmod(F.xxhash64("vec_id"), shares).cast("int").alias("share"))
    slices = dealt.join(reached, ["group", "share"]).select("vec_id", "vector", *keys)
    solve = lambda queries, data: best_of_group(queries, data, width, top)
    found = slices.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def run_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Searches all embeddings for every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
