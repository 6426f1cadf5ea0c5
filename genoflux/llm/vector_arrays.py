"""Vectors in Arrow batches, and tasks that meet a bounded set of vectors with a stream of others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, dim) of the vectors that can be compared.

    Null, empty and zero vectors are left out, and those with a null or non-finite component.
    """
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("dim", F.size("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equally long vectors."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def meet_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Run ``work(held, others)`` for every value of ``keys``.

    ``held`` has the group's rows with ``side`` 0, which the caller keeps few; ``others`` yields
    those with ``side`` 1 batch by batch, however many there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[tuple, int, pa.RecordBatch]]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in (*keys, "side")]
                changes = np.any([c[1:] != c[:-1] for c in columns], axis=0)
                starts = np.concatenate(([0], np.flatnonzero(changes) + 1, [batch.num_rows]))
                for a, b in zip(starts[:-1], starts[1:]):
                    yield tuple(c[a] for c in columns[:-1]), int(columns[-1][a]), batch.slice(a, b - a)

        stream = parts()
        ahead = [next(stream, None)]

        def take(key: tuple, side: int) -> Iterator[pa.RecordBatch]:
            while ahead[0] is not None and ahead[0][:2] == (key, side):
                yield ahead[0][2]
                ahead[0] = next(stream, None)

        while ahead[0] is not None:
            key = ahead[0][0]
            held = list(take(key, 0))
            if held:
                yield from work(pa.Table.from_batches(held).combine_chunks().to_batches()[0], take(key, 1))
            for _ in take(key, 1):  # nothing to meet
                pass

    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys, "side").mapInArrow(lambda batches: gathered(run(batches)), schema)


def gathered(batches: Iterator[pa.RecordBatch], rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, as each one sent costs as much as many rows."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
