"""Join of texts whose sets of word shingles are nearly equal, by parity sketches.

Each shingle flips one bit of a text's sketch. Every bit in which two sketches differ needs a
shingle that only one of the texts has, so the number of differing bits is at most the size of
the symmetric difference. Sets with a Jaccard similarity of at least s differ in at most
(1 - s) / (1 + s) of their summed sizes. A sketch cut into one block more than that therefore
has an equal block in every text it links with, and an equi-join on blocks misses no link.
Sizes fall into bands, each with its own number of blocks; a text near the upper end of a band
is sketched for the next band too, as its partners may lie there.

A sketch of fixed length tells large sets apart no better than chance. Their shingles are therefore
dealt to regions by hash. Two sets that link differ in some region by no more than its even share
of all differences, so each region has its own blocks and its own sketch, and no link is missed.

Groups of copies are never expanded into pairs. Texts with equal sets are one node. Nodes that
share a block compare one more sketch of that region, of one length for all, by the same bound, and pairs that
pass it a wider one that grows with the set, so few texts travel in vain. Each is first
verified with the closest other one, and the links found are joined to components. Then only
close nodes in different components are verified, so no link between components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoflux.llm.components import linked_components, shared_keys
from genoflux.llm.text_arrays import as_signed, byte_codes, map_slices, mix64, span_hashes, text_bytes, word_spans
from genoflux.session import cut_lineage, drop_stage

BLOCK_BITS = 64
SKETCH_BITS = 512  # of the sketch compared between texts that share a block
REGION_BITS = SKETCH_BITS // 4  # in which linked texts may differ; unrelated ones differ in about half
SET_BYTES = 1_000_000  # of texts turned into sets at a time
WIDE_BITS = 4  # per shingle, of the sketch compared before texts are fetched


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's word shingles, A-Z in lower case.

    A text with fewer words than a shingle has its whole sequence as its one shingle; one
    without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends, byte_codes(fold_case=True))
    bounds = np.searchsorted(rows, np.arange(len(column) + 1))
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(min(words, len(hashes))):
        rolled[:len(hashes) - k] = mix64(rolled[:len(hashes) - k] * np.uint64(3) + hashes[k:])
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(rolled[first:last - words + 1]))
        elif last > first:
            whole = np.uint64(last - first)
            for h in hashes[first:last]:
                whole = mix64(np.array([whole]) * np.uint64(3) + h)[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def size_bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """The bands in which a set of this size looks for partners: number, regions, blocks of a region.

    A partner may be larger by the factor 100 / percent. Bands are as wide, so that a set and all
    its partners lie in two bands at most. The number of regions is a power of two.
    """
    growth = 100 / min(percent, 99)
    band, last = int(math.log(size, growth)), int(math.log(max(size, size * 100 // percent), growth))
    found = []
    for b in range(band, last + 1):
        differing = 2 * math.ceil(growth ** (b + 1)) * (100 - percent) // (100 + percent)
        regions = 1 << max(0, math.ceil(math.log2(max(1, differing) / REGION_BITS)))
        found.append((b, regions, differing // regions + 1))
    return found


def parity_sketch(shingles: np.ndarray, bits: int, region: np.ndarray | int = 0, regions: int = 1) -> np.ndarray:
    """The sketch of each region, one after the other, in 64-bit words; each shingle flips one bit."""
    flips = np.bincount((shingles % np.uint64(bits)).astype(np.int64) + region * bits, minlength=regions * bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def wide_sketch(shingles: np.ndarray) -> bytes:
    """A parity sketch whose length, a power of two, grows with the set."""
    return parity_sketch(mix64(shingles), 1 << max(6, math.ceil(math.log2(WIDE_BITS * max(1, len(shingles)))))).tobytes()


def wide_bits_apart(a: bytes, b: bytes) -> int:
    """In how many bits two wide sketches differ; the longer one is folded to the shorter one's length."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def region_keys(shingles: np.ndarray, percent: int) -> list[tuple[int, float, np.ndarray, np.ndarray]]:
    """(cell, size, sketch, keys) of each region of a set; equal keys mean equal blocks.

    ``cell`` is the number of regions plus the region's own, from 0, and ``size`` its even share of the set.
    """
    mixed, keys = mix64(shingles), {}
    for band, regions, blocks in size_bands(len(shingles), percent) if len(shingles) else []:
        region = (mixed >> np.uint64(32)).astype(np.int64) % regions
        values = parity_sketch(shingles, blocks * BLOCK_BITS, region, regions)
        of_band = mix64(mix64(values) + np.arange(len(values), dtype=np.uint64) * np.uint64(1 << 20) + np.uint64(band))
        keys.setdefault(regions, (region, []))[1].append(of_band.reshape(regions, blocks))
    found = []
    for regions, (region, of_bands) in keys.items():
        sketches = parity_sketch(mixed, SKETCH_BITS, region, regions).reshape(regions, -1)
        found += [(regions + i, len(shingles) / regions, *pair) for i, pair in enumerate(zip(sketches, np.hstack(of_bands)))]
    return found


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), as_signed(np.concatenate([*arrays, np.zeros(0, np.uint64)])))


def sketch_texts(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """(id, size, set_hash, wide, regions) of each text of ``docs`` (id, text); see ``region_keys``."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = shingle_sets(batch.column("text"), words)
        regions = [region_keys(s, percent) for s in sets]
        cells, sizes, sketches, keys = ([r[i] for found in regions for r in found] for i in range(4))
        # Two independent sums identify a set: together they have 128 bits.
        sums = [(int(s.sum(dtype=np.uint64)), int(mix64(s).sum(dtype=np.uint64))) for s in sets]
        parts = pa.StructArray.from_arrays([pa.array(cells, pa.int32()), pa.array(sizes, pa.float64()), _lists(sketches), _lists(keys)],
                                           ["cell", "size", "sketch", "keys"])
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([b"%016x%016x" % pair for pair in sums], pa.binary()),
            pa.array([wide_sketch(s) for s in sets], pa.binary()),
            pa.ListArray.from_arrays(np.cumsum([0, *map(len, regions)]).astype(np.int32), parts)],
            ["id", "size", "set_hash", "wide", "regions"])

    return map_slices(docs, work, "id long, size long, set_hash binary, wide binary, "
                      "regions array<struct<cell: int, size: double, sketch: array<long>, keys: array<long>>>", slice_bytes=SET_BYTES)


def possible_links(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose wide sketches (``nodes``: node, size, wide) allow a link."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            apart = [wide_bits_apart(a, b) for a, b in zip(batch.column("wide_a").to_pylist(), batch.column("wide_b").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(np.array(apart, np.int64) <= sizes * (100 - percent) // (100 + percent)))

    both = pairs
    for end in "ab":
        both = both.join(nodes.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"), F.col("wide").alias(f"wide_{end}")), end)
    return both.select("a", "b", "size_a", "size_b", "wide_a", "wide_b").mapInArrow(work, "a long, b long")


def verified_links(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs (a, b) whose texts' shingle sets have a Jaccard similarity of at least ``percent``."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        linked = []
        for a, b in zip(shingle_sets(batch.column("text_a"), words), shingle_sets(batch.column("text_b"), words)):
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return map_slices(both, work, "a long, b long", text_col="text_a", slice_bytes=SET_BYTES)


def similar_groups(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, component): each text's number of shingles and its group of near copies.

    Two texts link when the Jaccard similarity of their sets of distinct word shingles is at
    least ``percent``; ``component`` is the smallest id reachable over links, the text's own
    included. Null texts and texts without words have size 0 and link with nothing. Rows that
    share an id are one node and give one row each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(sketch_texts(texts, percent, words))
    # Equal sets have equal sketches and keys; the smallest id stands for them.
    keyed = cut_lineage(sketches.where("size > 0").groupBy("set_hash").agg(
        F.min("id").alias("node"), *[F.first(c).alias(c) for c in ("size", "wide", "regions")]))
    kept = cut_lineage(sketches.select("id", "size", F.when(F.col("size") > 0, F.col("set_hash")).alias("set_hash")))
    drop_stage(sketches)
    regions = keyed.select(F.col("node").alias("id"), F.inline("regions"))
    members = cut_lineage(shared_keys(regions.select("id", "cell", F.explode("keys").alias("key"))))
    region_sketches = cut_lineage(regions.drop("keys"))
    nodes = cut_lineage(keyed.drop("regions"))
    drop_stage(keyed)

    def allowed(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        fit = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
        return np.where(fit, (size_a + size_b) * (100 - percent) // (100 + percent), -1)

    def verify(pairs: DataFrame) -> DataFrame:
        return verified_links(cut_lineage(possible_links(pairs, nodes, percent)), texts, percent, words)

    components = linked_components(members, region_sketches, allowed, verify)
    drop_stage(members, region_sketches)
    placed = nodes.join(components, nodes["node"] == components["id"], "left").select(
        "set_hash", F.coalesce("component", "node").alias("component"))
    return kept.join(placed, "set_hash", "left").select("id", "size", F.coalesce("component", "id").alias("component"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 90% of their three-word shingles.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id of the group).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    groups = similar_groups(docs, percent=90, words=3)
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
