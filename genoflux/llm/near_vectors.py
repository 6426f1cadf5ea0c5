"""Near-duplicate vectors by a join on low-dimensional blocks of their rotated coordinates.

Two unit vectors with cosine c lie at the squared distance 2 - 2c. A rotation spreads every
difference over all coordinates; cut into blocks, at least one block has no more than its
proportional share of the squared distance. Each block is joined on ranges: the first two
coordinates of a near pair differ by at most the block's radius, so it lies in the same or in
neighbouring cells of a grid. Cells are several radii wide, and only vectors within a radius of a
border are copied to the cell behind it. Pairs within a block's share are then compared exactly.
Vectors travel as they are stored and are rotated where they are compared.

Cells with many vectors are dealt to several tasks, each holding a bounded part of them while
the others stream by. Tasks return counts of links and a tree of links for each group found,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoflux.llm.components import connected_components
from genoflux.llm.vector_arrays import matrix, meet_groups, usable_vectors
from genoflux.session import cut_lineage

BLOCK_DIMS = 32
CELL_RADII = 4  # width of a cell
HELD_ROWS = 16_384
STREAMED_ROWS = 512
ROUNDING = 1e-9
# Home cell first, then the neighbours a vector visits; the other four visit it.
VISITS = ((0, 0), (1, 0), (0, 1), (1, 1), (1, -1))


def rotation(dim: int) -> np.ndarray:
    """A fixed random rotation of ``dim`` coordinates."""
    return np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))[0]


def block_bounds(dim: int) -> np.ndarray:
    """Where the blocks of a vector begin and end; none is shorter than two coordinates if avoidable."""
    return np.linspace(0, dim, max(1, dim // BLOCK_DIMS) + 1).astype(int)


def block_radii(dim: int, cosine: float) -> np.ndarray:
    """The largest distance within each block that its share of the squared distance allows."""
    return np.sqrt((2 - 2 * cosine) * np.diff(block_bounds(dim)) / dim) * (1 + ROUNDING) + ROUNDING


def turned(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in rotated coordinates."""
    values = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return values / np.sqrt((values ** 2).sum(axis=1, keepdims=True)) @ rotation(vectors.shape[1])


def _cells(vectors: DataFrame, cosine: float) -> DataFrame:
    """(dim, block, x, y, home, id, vector) of every grid cell a vector lies in or visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            dims = whole.column("dim").to_numpy()
            for dim in np.unique(dims):
                batch = whole.filter(pa.array(dims == dim))
                values = turned(matrix(batch.column("vector")))
                bounds, radii = block_bounds(dim), block_radii(dim, cosine)
                for block, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    # Most coordinates lie around 0, so a cell has its middle there.
                    x, y = (values[:, c] / (CELL_RADII * radii[block]) + 0.5 for c in (start, min(start + 1, end - 1)))
                    margin = (1 + ROUNDING) / CELL_RADII
                    for dx, dy in VISITS:
                        near = np.ones(len(values), bool)
                        for place, step in ((x, dx), (y, dy)):
                            if step:
                                near &= (place % 1 >= 1 - margin) if step > 0 else (place % 1 <= margin)
                        rows = pa.array(np.flatnonzero(near))
                        n = len(rows)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("dim").take(rows), pa.array(np.full(n, block, np.int32)), pa.array((np.floor(x[near]) + dx).astype(np.int32)),
                             pa.array((np.floor(y[near]) + dy).astype(np.int32)), pa.array(np.full(n, dx == dy == 0)), batch.column("id").take(rows),
                             batch.column("vector").take(rows)], ["dim", "block", "x", "y", "home", "id", "vector"])

    return vectors.mapInArrow(run, "dim int, block int, x int, y int, home boolean, id long, vector array<double>")


def _trees(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links a - b, every linked id with the smallest id it is connected to."""
    ids, flat = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right, low = flat[:len(a)], flat[len(a):], np.arange(len(ids))
    while True:
        least = np.minimum(low[left], low[right])
        lower = low.copy()
        np.minimum.at(lower, left, least)
        np.minimum.at(lower, right, least)
        lower = lower[lower]
        if (lower == low).all():
            return ids, ids[low]
        low = lower


def link_vectors(vectors: DataFrame, cosine: float = 0.9, held_rows: int = HELD_ROWS) -> DataFrame:
    """(id, links, low) in parts: links found by one task, and a smaller id the vector is connected to.

    ``vectors`` has (id, vector, dim) with distinct ids.
    """
    cells = cut_lineage(_cells(vectors, cosine))
    keys = ["dim", "block", "x", "y"]
    parts = cells.where("home").groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / held_rows).cast("int").alias("parts"))
    placed = cells.join(parts, keys)
    held = placed.where("home").select(*keys, F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(0).alias("side"), "home", "id", "vector")
    others = placed.select(*keys, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("side"), "home", "id", "vector")

    def work(rows: pa.RecordBatch, stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dim, block = rows.column("dim")[0].as_py(), rows.column("block")[0].as_py()
        bounds, limits = block_bounds(dim), block_radii(dim, cosine) ** 2
        ids, values = rows.column("id").to_numpy(), turned(matrix(rows.column("vector")))
        own = slice(bounds[block], bounds[block + 1])
        # Single precision finds the candidates, with room for its rounding.
        narrow = values[:, own].astype(np.float32)
        squares = (narrow ** 2).sum(axis=1)
        for whole in stream:
            for start in range(0, whole.num_rows, STREAMED_ROWS):
                batch = whole.slice(start, STREAMED_ROWS)
                other_ids, others = batch.column("id").to_numpy(), turned(matrix(batch.column("vector")))
                home = batch.column("home").to_numpy(zero_copy_only=False)
                thin = others[:, own].astype(np.float32)
                gaps = (thin ** 2).sum(axis=1)[:, None] + squares - 2 * thin @ narrow.T
                i, j = np.nonzero(gaps <= limits[block] + 1e-5)
                found = []
                for part in np.array_split(np.arange(len(i)), len(i) // 200_000 + 1):
                    a, b = i[part], j[part]
                    apart = np.add.reduceat((others[a] - values[b]) ** 2, bounds[:-1], axis=1)
                    # A pair near in several blocks counts in the first of them.
                    first = (apart <= limits).argmax(axis=1) == block
                    near = first & (apart[:, block] <= limits[block]) & ((others[a] * values[b]).sum(axis=1) >= cosine) & (other_ids[a] != ids[b])
                    found.append(part[near])
                found = np.concatenate(found)
                if len(found):
                    a, b = other_ids[i[found]], ids[j[found]]
                    # Both orders of a pair meet in their common home; a visitor meets the other once.
                    counted = np.concatenate((a, b[~home[i[found]]]))
                    nodes, low = _trees(a, b)
                    links = np.bincount(np.searchsorted(nodes, counted), minlength=len(nodes))
                    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(low)], ["id", "links", "low"])

    return meet_groups(held.unionByName(others), [*keys, "part"], work, "id long, links long, low long")


def near_duplicate_vectors(spark: SparkSession, data_dir: str, cosine: float = 0.9) -> DataFrame:
    """Group all embeddings whose cosine is at least ``cosine``, whatever their labels.

    Columns: vec_id, n_links (vectors linked directly), component_id (the smallest vec_id
    reachable over links), kept (whether the vector is that one). Vectors that cannot be
    compared link with nothing.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = cut_lineage(link_vectors(usable_vectors(rows, "vec_id", "embedding"), cosine))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    joined = rows.select("vec_id").join(links, F.col("vec_id") == links["id"], "left").drop("id")
    joined = joined.join(components, F.col("vec_id") == components["id"], "left")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
                         (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))
