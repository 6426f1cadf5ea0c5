"""NumPy views of Arrow text columns.

Python stages of this subpackage receive text as Arrow batches. These helpers expose the
UTF-8 bytes of a whole batch as one array, so splitting, hashing and counting run over
millions of bytes per call instead of one Python string at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1_000_000


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str,
               text_col: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Run ``work`` on row slices of ``df`` whose texts hold about ``slice_bytes`` bytes each.

    Bounds the memory of a task by the slice, not by the batch Spark happens to send. A text
    longer than the slice is a slice of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column(text_col))
            start = 0
            while start < batch.num_rows:
                end = int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right")) - 1
                end = min(max(end, start + 1), batch.num_rows)
                yield from work(batch.slice(start, end - start))
                start = end

    return df.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offset of each row in them; null = empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binary values that tile ``data`` at ``offsets``, without copying it."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes other than space and 0x09 to 0x0D; runs never cross rows."""
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate(([False], solid[:-1])) & ~fresh[:-1] if len(data) else solid
    after = np.concatenate((solid[1:], [False])) & ~fresh[1:] if len(data) else solid
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of white-space separated words in each row."""
    data, offsets = text_bytes(column)
    return np.bincount(word_spans(data, offsets)[2], minlength=len(column)).astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def byte_codes(fold_case: bool = False) -> np.ndarray:
    """A fixed random 64-bit code for each byte value; ``fold_case`` gives A-Z the codes of a-z."""
    codes = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span [start, end), equal for equal contents anywhere.

    A polynomial in an odd base: spans are differences of prefix sums, shifted back to a
    common origin by the inverse base, so the cost is per byte and not per span length.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    base = 0xD1342543DE82EF95
    powers, inverse = _powers(base, len(data)), _powers(pow(base, -1, 1 << 64), len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers, out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * inverse[np.minimum(starts, len(data) - 1)] + (ends - starts).astype(np.uint64))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    found = _POWERS.get(base)
    if found is None or len(found) < n:
        found = np.full(max(n, 1), base, np.uint64)
        found[0] = 1
        _POWERS[base] = np.cumprod(found, out=found)
    return _POWERS[base][:n]


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + length]`` for every pair."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def as_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned 64-bit hashes as the signed integers Spark stores."""
    return values.view(np.int64)
