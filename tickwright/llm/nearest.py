"""Exact top-k search by inner product with a vector-approximation table.

Every vector is first stored as one small cell number per component, an eighth of its size as
doubles.  Queries scan these cells only: they bound each score from below and above, and a vector
whose upper bound is under a query's k-th greatest lower bound can't be among its k best.  The
exact vectors are then read once, for the few pairs that are left, whose scores decide.

Components are scaled and rounded down to whole numbers, so scores are exact and ties are
real; they go to the smaller key.  Vectors that are null or empty, or hold null or
non-finite components, take no part.  Vectors are compared with queries of their own length
only.  A query is never its own neighbour.  With fewer than k candidates, all are returned.
Each row of a repeated key takes part by its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.session import fresh_folder

CELLS = 256
QUERIES_AT_ONCE = 8_192
COMPARED_AT_ONCE = 512
VECTORS_AT_ONCE = 4_096
PAIRS_AT_ONCE = 1_000_000


def whole_vectors(keys: pa.Array, vectors: pa.Array, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Keys and scaled whole-number components of the usable vectors, by vector length."""
    sizes, out = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        own = pa.array(np.flatnonzero(sizes == size))
        values = vectors.take(own).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        ids = keys.take(own)
        good = np.isfinite(values).all(axis=1) & ids.is_valid().to_numpy(zero_copy_only=False)
        if good.any():
            out[size] = (ids.filter(pa.array(good)).to_numpy().astype(np.int64),
                         np.floor(values[good] * scale).astype(np.int64))
    return out


def few_copies(keys: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Positions of the vectors without those equal to ``most`` others of smaller keys."""
    _, kind = np.unique(vectors, axis=0, return_inverse=True)
    kind = kind.reshape(-1)
    order = np.lexsort((keys, kind))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(kind[order]) != 0) | (np.diff(keys[order]) != 0)
    order = order[fresh]
    kind = kind[order]
    return order[np.arange(len(order)) - np.searchsorted(kind, kind) < most]


def approximate(vectors: DataFrame, k: int, scale: int, key: str, vector: str) -> DataFrame:
    """Each usable vector's cells: component j lies ``cells[j]`` steps of ``width`` above ``low``.

    Ties go to smaller keys, so of equal vectors in a batch only the k + 1 of the smallest keys
    can be anyone's neighbours, and the others are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, (keys, whole) in whole_vectors(batch.column(0), batch.column(1), scale).items():
                stay = few_copies(keys, whole, k + 1)
                keys, whole = keys[stay], whole[stay]
                low = whole.min(axis=1)
                width = (whole.max(axis=1) - low) // CELLS + 1
                cells = ((whole - low[:, None]) // width[:, None]).astype(np.uint8)
                ends = pa.array(np.arange(len(keys) + 1) * size, pa.int32())
                packed = pa.Array.from_buffers(pa.binary(), len(keys), [None, ends.buffers()[1], pa.py_buffer(cells.tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(low), pa.array(width), packed],
                                                 ["vec_id", "low", "width", "cells"])

    return vectors.select(key, vector).mapInArrow(run, "vec_id long, low long, width long, cells binary")


class Contest:
    """What a scan of cells leaves of the vectors for a group of queries of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors = ids, vectors
        # The greatest lower bounds of each query; one of them may be its own.
        self.best = np.full((len(ids), k + 1), -np.inf)
        self.left, self.pairs = [], 0

    def add(self, keys: np.ndarray, low: np.ndarray, width: np.ndarray, cells: np.ndarray) -> None:
        """Let more vectors compete."""
        middles = low[:, None] + cells * width[:, None].astype(np.float64) + (width[:, None] - 1) / 2
        half = (width - 1) / 2 + 1e-9 * (np.abs(low) + CELLS * width)  # the second part is for rounding
        for first in range(0, len(self.ids), COMPARED_AT_ONCE):
            queries = self.vectors[first:first + COMPARED_AT_ONCE].astype(np.float64)
            best = self.best[first:first + COMPARED_AT_ONCE]
            scores, reach = queries @ middles.T, np.outer(np.abs(queries).sum(axis=1), half)
            lower, upper = scores - reach, scores + reach
            better = np.flatnonzero((lower > best.min(axis=1)[:, None]).any(axis=1))
            if len(better):
                kept = best.shape[1]
                best[better] = np.partition(np.hstack([best[better], lower[better]]), -kept, axis=1)[:, -kept:]
            q, v = np.nonzero(upper >= best.min(axis=1)[:, None])
            others = self.ids[first + q] != keys[v]
            q, v = q[others], v[others]
            self.left.append((first + q, keys[v], lower[q, v], upper[q, v]))
            self.pairs += len(q)

    def take(self) -> pa.RecordBatch:
        """The pairs still open since the last call, with the bounds of their scores."""
        q, keys, lower, upper = (np.concatenate(side) for side in zip(*self.left))
        self.left, self.pairs = [], 0
        stay = upper >= self.best.min(axis=1)[q]
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[q[stay]]), *(pa.array(side[stay]) for side in (keys, lower, upper))],
            ["query_id", "vec_id", "lower", "upper"])


def scan_cells(cells: DataFrame, queries: DataFrame, k: int, scale: int, key: str, vector: str) -> DataFrame:
    """Pairs of a bounded number of queries with vectors that each input partition can't rule out."""
    asked = queries.select(key, vector).toArrow().combine_chunks()
    shared = cells.sparkSession.sparkContext.broadcast(
        {} if not asked.num_rows else whole_vectors(asked[key].combine_chunks(), asked[vector].combine_chunks(), scale))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contests = {size: Contest(*group, k) for size, group in shared.value.items()}
        for batch in batches:
            sizes = pc.binary_length(batch.column(3)).to_numpy()
            for size in np.unique(sizes).tolist():
                if size not in contests:
                    continue
                rows = np.flatnonzero(sizes == size)
                for at in range(0, len(rows), VECTORS_AT_ONCE):
                    part = batch.take(pa.array(rows[at:at + VECTORS_AT_ONCE]))
                    packed = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint8).reshape(-1, size)
                    contests[size].add(*(part.column(i).to_numpy() for i in range(3)), packed)
                    if contests[size].pairs > PAIRS_AT_ONCE:
                        yield contests[size].take()
        yield from (contest.take() for contest in contests.values() if contest.left)

    return cells.select("vec_id", "low", "width", "cells").mapInArrow(
        run, "query_id long, vec_id long, lower double, upper double")


def open_pairs(bounds: DataFrame, k: int) -> DataFrame:
    """The pairs (query_id, vec_id) whose upper bound reaches the query's k-th greatest lower bound."""
    surest = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    floors = (bounds.select("query_id", "lower", F.row_number().over(surest).alias("rank"))
              .where(F.col("rank") == k).select("query_id", F.col("lower").alias("floor")))
    return (bounds.join(floors, "query_id", "left").where(F.col("floor").isNull() | (F.col("upper") >= F.col("floor")))
            .select("query_id", "vec_id").distinct())


def exact_scores(pairs: DataFrame, vectors: DataFrame, queries: DataFrame, scale: int, key: str, vector: str) -> DataFrame:
    """The pairs with the inner product of their whole-number vectors."""
    product = F.aggregate(F.zip_with("asked", "own", lambda a, b: F.floor(a.cast("double") * scale) * F.floor(b.cast("double") * scale)),
                          F.lit(0).cast("long"), lambda total, x: total + x)

    def usable(name: str) -> Column:
        return F.forall(name, lambda x: F.abs(x) < float("inf"))  # NaN counts as greater

    return (pairs.join(vectors.select(F.col(key).alias("vec_id"), F.col(vector).alias("own")), "vec_id")
            .join(queries.select(F.col(key).alias("query_id"), F.col(vector).alias("asked")), "query_id")
            .where((F.size("own") == F.size("asked")) & usable("own") & usable("asked"))
            .select("query_id", "vec_id", product.alias("score")))


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id",
                   vector: str = "embedding") -> DataFrame:
    """The k highest-scoring other vectors of each query, over all vectors.

    Queries are taken in blocks of bounded size, each sent to all tasks; the pairs that the scans
    leave gather in a table.
    """
    spark = vectors.sparkSession
    folder = fresh_folder(spark, "neighbours")
    approximate(vectors, k, scale, key, vector).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    queries = vectors.where(is_query & F.col(key).isNotNull())
    n_blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    for block in range(n_blocks):
        own = queries.where(F.pmod(F.xxhash64(key), F.lit(n_blocks)) == block)
        scan_cells(cells, own, k, scale, key, vector).write.mode("append").parquet(f"{folder}/bounds")
    pairs = open_pairs(spark.read.parquet(f"{folder}/bounds"), k)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (exact_scores(pairs, vectors, queries, scale, key, vector)
            .withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
