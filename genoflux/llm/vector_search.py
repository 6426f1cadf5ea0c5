"""Nearest vectors by inner product, with a vantage-point tree per shard.

A shard holds a bounded number of vectors. One more component lifts them to equal length, so
that the largest inner product is the smallest distance and the triangle inequality holds. Each
tree node splits its vectors by their distance to a vantage point. A search skips a side of the
split when the distance to it, times ``relax``, exceeds the query's current k-th best distance:
with ``relax`` 1 no neighbour is lost; larger values skip more and may lose some. Queries walk
the tree in batches, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoflux.llm.vector_arrays import matrix, meet_groups, usable_vectors
from genoflux.session import cut_lineage

SHARD_ROWS = 8192
LEAF_ROWS = 512
ROUNDING = 1e-9


class VantageTree:
    """Search of one shard; ``ids`` and ``vectors`` are its rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (vectors[order] ** 2).sum(axis=1)
        self.longest = squares.max()
        self.lifted = np.column_stack((self.vectors, np.sqrt(self.longest - squares)))
        self.leaf_rows, self.rng = leaf_rows, np.random.default_rng(len(ids))
        self.root = self._split(np.arange(len(ids)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= self.leaf_rows:
            return rows
        centre = self.lifted[self.rng.choice(rows)]
        away = np.sqrt(((self.lifted[rows] - centre) ** 2).sum(axis=1))
        radius = np.median(away)
        inside = away <= radius
        if inside.all():  # many copies at one distance
            return rows
        return centre, radius, self._split(rows[inside]), self._split(rows[~inside])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids and inner products of each query's k best, padded with -1."""
        self.query_ids, self.queries = query_ids, queries
        self.squares = (queries ** 2).sum(axis=1)
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1, np.int64)
        self._visit(self.root, np.arange(len(queries)), relax)
        return self.found, self.best

    def _reach(self, q: np.ndarray) -> np.ndarray:
        """Distance of the k-th best so far."""
        return np.sqrt(np.maximum(self.squares[q] + self.longest - 2 * self.best[q, -1], 0)) + ROUNDING

    def _visit(self, node, q: np.ndarray, relax: float) -> None:
        if not len(q):
            return
        if isinstance(node, np.ndarray):
            self._compare(node, q)
            return
        centre, radius, inside, outside = node
        away = np.sqrt(np.maximum(self.squares[q] + (centre ** 2).sum() - 2 * self.queries[q] @ centre[:-1], 0))
        near = away <= radius
        self._visit(inside, q[near], relax)
        self._visit(outside, q[~near], relax)
        reached = np.abs(away - radius) * relax <= self._reach(q)
        self._visit(outside, q[near & reached], relax)
        self._visit(inside, q[~near & reached], relax)

    def _compare(self, rows: np.ndarray, q: np.ndarray) -> None:
        rough = self.queries[q] @ self.vectors[rows].T
        rough[self.query_ids[q][:, None] == self.ids[rows][None, :]] = -np.inf
        k = self.best.shape[1]
        # Only what can enter the k best is summed up again, in one order for all vectors, so that equal vectors tie.
        floor = self.best[q, -1]
        if len(rows) > k:
            floor = np.maximum(floor, np.partition(rough, len(rows) - k, axis=1)[:, len(rows) - k])
        slack = ROUNDING * np.sqrt(self.squares[q] * self.longest)
        at, column = np.nonzero((rough >= (floor - slack)[:, None]) & (rough > -np.inf))
        scores = (self.queries[q[at]] * self.vectors[rows[column]]).sum(axis=1)
        changed, first = np.unique(at, return_index=True)
        for i, a, b in zip(changed, first, np.append(first[1:], len(at))):
            row = q[i]
            ids = np.concatenate((self.found[row], self.ids[rows[column[a:b]]]))
            values = np.concatenate((self.best[row], scores[a:b]))
            order = np.lexsort((ids, -values))[:k]
            self.found[row], self.best[row] = ids[order], values[order]


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors of largest inner product for each query.

    Both tables have (id, vector, dim); a query meets the vectors of its own length, but for
    the row with its id. Ties go to the smaller id. With fewer than k candidates all are given.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    held = vectors.select("dim", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(0).alias("side"), "id", "vector")
    asked = queries.select("dim", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(1).alias("side"), "id", "vector")

    def work(rows: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(rows.column("id").to_numpy(), matrix(rows.column("vector")))
        for batch in others:
            ids = batch.column("id").to_numpy()
            found, scores = tree.search(ids, matrix(batch.column("vector")), k, relax)
            filled = np.isfinite(scores.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, k)[filled]), pa.array(found.ravel()[filled]), pa.array(scores.ravel()[filled])],
                                             ["query_id", "vec_id", "score"])

    best = meet_groups(held.unionByName(asked), ["dim", "shard"], work, "query_id long, vec_id long, score double")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding among all others.

    Columns: query_id, rank (from 1), vec_id, score (the inner product).
    """
    vectors = cut_lineage(usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"))
    return search_vectors(vectors, vectors.where("id % 20 = 0"))
