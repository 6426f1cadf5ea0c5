"""Connected components of a graph given as a table of edges, or of rows that share keys.

The edges are rewired in alternating rounds: every node links its larger neighbours to its
smallest neighbour, then every node links its smaller neighbours and itself to the smallest.
Each round keeps the components and brings the graph closer to one star around the smallest
node of each component; it ends when only such stars are left. Only edges are shuffled, never a
component as a whole, and each round is stored so that a lost executor repeats one round only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoflux.llm.vector_arrays import gathered, matrix, meet_groups
from genoflux.session import cut_lineage, drop_stage

HELD_ROWS = 2048
FEW_ROWS = 64  # keys with up to so many ids are compared many at a time
COMPARED_ROWS = 512


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of ``edges`` (a, b) that has a neighbour.

    ``component`` is the smallest id reachable, the node itself included. Loops, repeated
    edges and nulls are allowed; loops and edges with a null link nothing.
    """
    stars = cut_lineage(_pairs(edges.select("a", "b")))
    while not _only_stars(stars):
        before, stars = stars, cut_lineage(_small_star(_large_star(stars)))
        drop_stage(before)
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller node ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _only_stars(stars: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or is one, never both."""
    ends = stars.select(F.expr("inline(array(named_struct('node', a, 'up', 1, 'down', 0), named_struct('node', b, 'up', 0, 'down', 1)))"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def _linked_to_smallest(neighbours: DataFrame) -> DataFrame:
    """Edges (node, neighbour) with the smallest of each node and its neighbours as ``low``."""
    lowest = neighbours.groupBy("node").agg(F.min("neighbour").alias("low")).select("node", F.least("node", "low").alias("low"))
    return neighbours.join(lowest, "node")


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.selectExpr("a as node", "b as neighbour").unionByName(stars.selectExpr("b as node", "a as neighbour"))
    return _linked_to_smallest(both).where("neighbour > node").select(F.col("neighbour").alias("a"), F.col("low").alias("b"))


def _small_star(stars: DataFrame) -> DataFrame:
    linked = _linked_to_smallest(stars.selectExpr("a as node", "b as neighbour"))
    return _pairs(linked.selectExpr("neighbour as a", "low as b").unionByName(linked.selectExpr("node as a", "low as b")))


def shared_keys(keys: DataFrame) -> DataFrame:
    """(key, id, ..., n): the rows of every key that has at least two, and their number.

    The rows are counted where they meet, so they are shuffled once.
    """
    others = [c for c in keys.columns if c not in ("key", "id")]
    return keys.select("key", "id", *others, F.count(F.lit(1)).over(Window.partitionBy("key")).alias("n")).where("n > 1")


Allowed = Callable[[np.ndarray, np.ndarray], np.ndarray]


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, which are sorted by ``key``, in batches that never part the rows of a key."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.Table.from_batches([*rest, batch]).combine_chunks().to_batches()[0]
        keys = batch.column("key").to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield batch.slice(0, last)
        rest = [batch.slice(last)]
    yield from rest


def pairs_of_keys(rows: pa.RecordBatch, allowed: Allowed, nearest: bool) -> pa.RecordBatch:
    """The close pairs within each key of ``rows``, for all keys at once; see ``close_pairs``."""
    keys, ids, parts, sizes = (rows.column(c).to_numpy() for c in ("key", "id", "part", "size"))
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    place = np.arange(len(keys))
    after = np.repeat(ends, np.diff(ends, prepend=0)) - place - 1
    a = np.repeat(place, after)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
    apart_ids = (ids[a] != ids[b]) & (parts[a] != parts[b])
    a, b = a[apart_ids], b[apart_ids]
    a, b = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
    apart = np.zeros(len(a), np.int32)
    for lane in np.ascontiguousarray(matrix(rows.column("sketch")).view(np.uint64).T):
        apart += np.bitwise_count(lane[a] ^ lane[b])
    close = apart <= allowed(sizes[b], sizes[a])
    a, b, apart = a[close], b[close], apart[close]
    if nearest:
        order = np.lexsort((ids[a], apart, b))
        order = order[np.diff(b[order], prepend=-1) > 0]
        a, b = a[order], b[order]
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def close_pairs(members: DataFrame, allowed: Allowed, nearest: bool) -> DataFrame:
    """The distinct pairs (a, b) of ids that share a key, differ in ``part`` and have close sketches.

    ``members`` has (key, id, n, part, size, sketch). ``allowed`` gives the most bits in which two
    sketches may differ, from both sizes. With ``nearest``, each id is paired only with the
    closest smaller id of its key (of each ``HELD_ROWS`` ids, in large keys). Sketches are
    compared inside the tasks, which hold a bounded part of a key while its other rows pass by.
    Keys with few ids, usually almost all, are compared many at a time.
    """
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = members.where(F.col("n") <= FEW_ROWS).select("key", "id", "part", "size", "sketch")
    few = few.repartition(partitions, "key").sortWithinPartitions("key").mapInArrow(
        lambda batches: gathered(pairs_of_keys(rows, allowed, nearest) for rows in whole_keys(batches)), "a long, b long")
    members = members.where(F.col("n") > FEW_ROWS)
    split = F.ceil(F.col("n") / HELD_ROWS).cast("int")
    columns = ["id", "part", "size", "sketch"]
    held = members.select("key", F.pmod(F.xxhash64("id"), split).cast("int").alias("share"), F.lit(0).alias("side"), "n", *columns)
    # A key with one share needs no second copy of its rows.
    others = members.where(F.col("n") > HELD_ROWS).select(
        "key", F.explode(F.sequence(F.lit(0), split - 1)).alias("share"), F.lit(1).alias("side"), "n", *columns)

    def work(rows: pa.RecordBatch, stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows.column("n")[0].as_py() <= HELD_ROWS:
            stream = iter([rows])
        ids, parts, sizes = (rows.column(c).to_numpy() for c in columns[:3])
        sketches = matrix(rows.column("sketch")).view(np.uint64)
        for whole in stream:
            for start in range(0, whole.num_rows, COMPARED_ROWS):
                batch = whole.slice(start, COMPARED_ROWS)
                other_ids, other_parts, other_sizes = (batch.column(c).to_numpy() for c in columns[:3])
                apart = np.zeros((batch.num_rows, len(ids)), np.int32)
                for lane, own in zip(matrix(batch.column("sketch")).view(np.uint64).T, sketches.T):
                    apart += np.bitwise_count(lane[:, None] ^ own)
                close = (apart <= allowed(other_sizes[:, None], sizes)) & (ids < other_ids[:, None]) & (parts != other_parts[:, None])
                if nearest:
                    b = np.flatnonzero(close.any(axis=1))
                    a = np.where(close[b], apart[b], np.iinfo(np.int32).max).argmin(axis=1)
                else:
                    b, a = np.nonzero(close)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(other_ids[b])], ["a", "b"])

    return meet_groups(held.unionByName(others), ["key", "share"], work, "a long, b long").unionByName(few).distinct()


def linked_components(members: DataFrame, sketches: DataFrame, allowed: Allowed,
                      verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) over the links that ``verify`` finds among ids that share a key.

    ``members`` (key, id, cell, n) comes from ``shared_keys``, and ``sketches`` has (id, cell, size,
    sketch): an id may have several sketches, and ``cell`` tells which one belongs to a key. Linked
    ids share a key whose sketches differ in no more bits than ``allowed``. ``verify`` keeps the
    pairs (a, b) that are linked. Ids are first tried with the closest smaller one of each key, so
    a group of copies gives about one pair each. Then only ids that are still in different
    components are paired, so no link between components is missed.
    """
    members = members.join(sketches, ["id", "cell"])
    tried = cut_lineage(close_pairs(members.withColumn("part", F.col("id")), allowed, nearest=True))
    links = cut_lineage(verify(tried))
    components = connected_components(links)
    placed = members.join(components, "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    rest = cut_lineage(close_pairs(placed, allowed, nearest=False).join(tried, ["a", "b"], "left_anti"))
    more = cut_lineage(verify(rest))
    drop_stage(tried, rest)
    return components if more.isEmpty() else connected_components(links.unionByName(more))
