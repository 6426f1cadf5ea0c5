"""Remove passages that occur earlier in a corpus, found with enhanced suffix arrays.

A passage counts as repeated when a string of ``length`` bytes also starts earlier: in a
document with a smaller id, or earlier in the same one. One suffix array over a corpus would
not fit any task, so equal strings are first brought together: among the short substrings of a
``length``-byte string, the one with the smallest hash is its anchor. Equal strings have equal
anchors at equal places, so strings are compared only within an anchor's group, and neighbouring
strings, which mostly share their anchor, travel as one context.

Contexts that are equal as a whole, as all are inside copied passages, need no comparison: each
but the first is repeated. What is left are the different contexts of one anchor, at the edges
of passages. Their suffixes are sorted, and a scan over the common prefixes of neighbours with
a stack yields the tree of prefix intervals. An interval whose occurrences differ in the byte
before them is a maximal repeat; each gives all its occurrences, and all but the first go.

A phrase that very many texts have in different surroundings gives its anchor more contexts than
one task should hold. Their strings are grouped by hash instead, which spreads them over tasks
and removes the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoflux.llm.text_arrays import as_signed, binary_array, byte_codes, map_slices, span_hashes, text_bytes
from genoflux.session import cut_lineage

LENGTH = 100
ANCHOR_BYTES = 24
GROUP_ROWS = 2000  # contexts compared at a time, more where one group has more
HELD_CONTEXTS = 2000  # of one anchor; the strings of more contexts are spread over tasks


def _smallest_ahead(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each place, where the smallest of the next ``window`` hashes is; the first if equal."""
    place, value, width = np.arange(len(hashes), dtype=np.int32), hashes, 1
    while width < window:
        shift = min(width, window - width)
        later = value[shift:] < value[:-shift]
        place = np.where(later, place[shift:], place[:-shift])
        value = np.where(later, value[shift:], value[:-shift])
        width += shift
    return place


def find_contexts(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """(id, first, last, anchor_hash, context_hash): the strings that share an anchor.

    They have ``length`` bytes and start from byte ``first`` to ``last`` of the text (id, text).
    """
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch.column("text"))
        if len(data) < length:
            return
        codes, grams = byte_codes(), np.arange(len(data) - anchor_bytes + 1)
        hashes = span_hashes(data, grams, grams + anchor_bytes, codes)
        anchors = _smallest_ahead(hashes, length - anchor_bytes + 1)
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[:len(anchors)]
        starts = np.flatnonzero(np.arange(len(anchors)) + length <= offsets[row + 1])
        if not len(starts):
            return
        # A new context begins where the anchor or the text changes.
        fresh = np.append(True, (np.diff(anchors[starts]) != 0) | (np.diff(row[starts]) != 0))
        begin = np.flatnonzero(fresh)
        first, last = starts[begin], starts[np.append(begin[1:], len(starts)) - 1]
        anchor, owner = anchors[first].astype(np.int64), row[first]
        contexts = span_hashes(data, first, last + length, codes) + (anchor - first).astype(np.uint64)
        base = offsets[owner]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(owner)), *(pa.array((x - base).astype(np.int32)) for x in (first, last)),
             pa.array(as_signed(hashes[anchor])), pa.array(as_signed(contexts))],
            ["id", "first", "last", "anchor_hash", "context_hash"])

    return map_slices(texts, work, "id long, first int, last int, anchor_hash long, context_hash long")


def maximal_repeats(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Size and places of every maximal repeat of at least ``length`` bytes among some strings.

    The strings tile ``data`` at ``offsets``; only strings of the same group are compared. A
    string's start counts as a different left neighbour, as it may go on outside.
    """
    owner = np.repeat(np.arange(len(groups)), np.diff(offsets))
    places = np.flatnonzero(np.arange(len(data)) + length <= offsets[owner + 1])
    if not len(places):
        return
    # Suffixes that share their first bytes with no other can't open a repeat, nor can those
    # that all have the same left neighbour: their repeat begins further left.
    prefixes = span_hashes(data, places, places + length, byte_codes()) ^ groups[owner[places]].view(np.uint64)
    order = np.argsort(prefixes, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(prefixes[order]) != 0))
    left = np.where(places == offsets[owner[places]], 256, data[places - 1].astype(np.int16))[order]
    sizes = np.diff(np.append(heads, len(order)))
    low, high = np.minimum.reduceat(left, heads), np.maximum.reduceat(left, heads)
    open_ = (sizes > 1) & ((low != high) | (high == 256))
    kept = order[np.repeat(open_, sizes)]
    if not len(kept):
        return
    suffixes, runs = places[kept], np.repeat(np.arange(int(open_.sum())), sizes[open_])
    neighbours = left[np.repeat(open_, sizes)]
    yield from _prefix_intervals(data, suffixes, offsets[owner[suffixes] + 1], neighbours, runs, length)


def _prefix_intervals(data: np.ndarray, suffixes: np.ndarray, ends: np.ndarray, left: np.ndarray, runs: np.ndarray,
                      length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The maximal repeats that begin at ``suffixes``; those of a run share ``length`` bytes.

    ``left`` has the byte before each suffix, 256 at the start of a string.
    """
    width = int((ends - suffixes).max())
    at = np.minimum(suffixes[:, None] + np.arange(width), len(data) - 1)
    text = np.where(suffixes[:, None] + np.arange(width) < ends[:, None], data[at], 0).astype(np.uint8)
    # The enhanced suffix array: suffixes in byte order, and the common prefix of neighbours.
    keys = np.concatenate((runs.astype(">u4").view(np.uint8).reshape(-1, 4), text), axis=1)
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{width + 4}").ravel(), kind="stable")
    text, suffixes, ends, left, runs = text[order], suffixes[order], ends[order], left[order], runs[order]
    differ = text[1:] != text[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum((ends - suffixes)[1:], (ends - suffixes)[:-1]))
    common[runs[1:] != runs[:-1]] = 0
    changes = np.concatenate(([0], np.cumsum(left[1:] != left[:-1])))
    edge = np.concatenate(([0], np.cumsum(left == 256)))
    stack = [(0, 0)]  # common prefix and first suffix of the intervals that are still open
    for i, prefix in enumerate([*common.tolist(), 0]):
        start = i
        while stack[-1][0] > prefix:
            size, start = stack.pop()
            if size >= length and (changes[i] > changes[start] or edge[i + 1] > edge[start]):
                yield size, suffixes[start:i + 1]
        if stack[-1][0] < prefix:
            stack.append((prefix, start))


def merged_spans(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of each id, with those that touch or overlap joined."""
    if not len(ids):
        return ids, starts.astype(np.int32), ends.astype(np.int32)
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    # Ids lie apart on one line, so one running maximum serves all of them.
    shift = np.concatenate(([0], np.cumsum(ids[1:] != ids[:-1]))) * (int(ends.max()) + 1)
    reached = np.maximum.accumulate(ends + shift)
    first = np.flatnonzero(np.append(True, (starts + shift)[1:] > reached[:-1]))
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], starts[first].astype(np.int32), (reached - shift)[last].astype(np.int32)


def _repeated_in_contexts(contexts: DataFrame, length: int) -> DataFrame:
    """(id, start, end) of every later occurrence in ``contexts`` (id, first, anchor_hash, bytes)."""
    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("bytes"))
        ids, first = batch.column("id").to_numpy(), batch.column("first").to_numpy().astype(np.int64)
        found = [(np.zeros(0, np.int64), 0)]
        for size, places in maximal_repeats(data, offsets, batch.column("anchor_hash").to_numpy(), length):
            rows = np.searchsorted(offsets, places, side="right") - 1
            starts = first[rows] + places - offsets[rows]
            earliest = np.lexsort((starts, ids[rows]))[0]
            found.append((np.delete(places, earliest), size))
        places = np.concatenate([p for p, _ in found])
        sizes = np.repeat([s for _, s in found], [len(p) for p, _ in found])
        rows = np.searchsorted(offsets, places, side="right") - 1
        starts = first[rows] + places - offsets[rows]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in merged_spans(ids[rows], starts, starts + sizes)], ["id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Whole groups are compared together; the last one may go on in the next batch.
            hashes = batch.column("anchor_hash").to_numpy()
            cuts = np.flatnonzero(hashes[1:] != hashes[:-1]) + 1
            if held and len(hashes) and held[-1].column("anchor_hash")[-1].as_py() != hashes[0]:
                yield compare(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                held = []
            begin = 0
            for cut in [c for c, following in zip(cuts, [*cuts[1:], None]) if following is None or c - begin >= GROUP_ROWS]:
                if cut > begin:
                    yield compare(pa.Table.from_batches([*held, batch.slice(begin, cut - begin)]).combine_chunks().to_batches()[0])
                    held, begin = [], cut
            if begin < batch.num_rows:
                held.append(batch.slice(begin))
        if held:
            yield compare(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    partitions = int(contexts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return contexts.repartition(partitions, "anchor_hash").sortWithinPartitions("anchor_hash").mapInArrow(run, "id long, start int, end int")


def _repeated_in_strings(contexts: DataFrame, length: int) -> DataFrame:
    """What ``_repeated_in_contexts`` finds, from the hashes of all strings of ``length`` bytes."""
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch.column("bytes"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        places = np.flatnonzero(np.arange(len(data)) + length <= offsets[row + 1])
        row = row[places]
        starts = batch.column("first").to_numpy()[row] + places - offsets[row]
        yield pa.RecordBatch.from_arrays(
            [batch.column("anchor_hash").take(pa.array(row)), pa.array(as_signed(span_hashes(data, places, places + length, byte_codes()))),
             batch.column("id").take(pa.array(row)), pa.array(starts.astype(np.int32))], ["anchor_hash", "string_hash", "id", "start"])

    strings = cut_lineage(map_slices(contexts, work, "anchor_hash long, string_hash long, id long, start int", "bytes"))
    keys = ["anchor_hash", "string_hash"]
    shared = strings.groupBy(*keys).agg(F.min(F.struct("id", "start")).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = strings.join(shared, keys).where(F.struct("id", "start") != F.col("earliest"))
    return later.select("id", "start", (F.col("start") + length).cast("int").alias("end"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """(id, start, end) of the repeated bytes of each text (id, text); spans may overlap."""
    contexts = find_contexts(texts, length, anchor_bytes)
    together = Window.partitionBy("anchor_hash")
    copies = Window.partitionBy("anchor_hash", "context_hash").orderBy("id", "first")
    shared = cut_lineage(contexts.withColumn("copy", F.row_number().over(copies) > 1)
                         .withColumn("mixed", F.min("context_hash").over(together) != F.max("context_hash").over(together))
                         .where("copy or mixed").select("id", "first", "last", "copy", F.when(~F.col("copy"), F.col("anchor_hash")).alias("anchor_hash")))
    whole = shared.where("copy").select("id", F.col("first").alias("start"), (F.col("last") + length).cast("int").alias("end"))
    single = shared.where("not copy")
    # Stored, so its size is known and Spark sends it to all tasks only where it is small.
    crowded = cut_lineage(single.groupBy("anchor_hash").count().where(F.col("count") > HELD_CONTEXTS).select("anchor_hash"))

    def with_bytes(contexts: DataFrame) -> DataFrame:
        edges = contexts.groupBy("id").agg(F.collect_list(F.struct("first", "last", "anchor_hash")).alias("edges"))
        return texts.join(edges, "id").select("id", F.col("text").cast("binary").alias("text"), F.explode("edges").alias("edge")).select(
            "id", "edge.first", "edge.anchor_hash", F.substring("text", F.col("edge.first") + 1, F.col("edge.last") - F.col("edge.first") + length).alias("bytes"))

    compared = _repeated_in_contexts(with_bytes(single.join(crowded, "anchor_hash", "left_anti")), length)
    return whole.unionByName(compared).unionByName(_repeated_in_strings(with_bytes(single.join(crowded, "anchor_hash", "left_semi")), length))


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, spans, kept): each text's size, its removed runs and its remaining bytes.

    ``spans`` lists start and end of each maximal removed run. A null text is empty. Ids must be
    distinct: rows that share one are taken for one text and lose each other's spans.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    by_text = repeated_spans(texts, length, anchor_bytes).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found"))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch.column("text"))
        found = batch.column("found").fill_null([])
        spans = found.flatten()
        rows = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
        sizes = np.diff(offsets)
        starts, ends = (offsets[rows] + np.minimum(spans.field(i).to_numpy(), sizes[rows]) for i in (0, 1))
        depth = np.cumsum(np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1))[:-1]
        gone = np.concatenate((depth > 0, [False]))
        # Runs end with their text, also where the next text's first bytes go too.
        fresh = np.zeros(len(gone), bool)
        fresh[offsets] = True
        begin = np.flatnonzero(gone & (fresh | ~np.append(False, gone[:-1])))
        stop = np.flatnonzero(np.append(False, gone[:-1]) & (fresh | ~gone))
        owner = np.searchsorted(offsets, begin, side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array((x - offsets[owner]).astype(np.int32)) for x in (begin, stop)], ["start", "end"])
        kept = np.concatenate(([0], np.cumsum(~gone[:-1])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes), pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32), runs),
             binary_array(data[~gone[:-1]], kept[offsets]).cast(pa.binary())], ["id", "n_bytes", "spans", "kept"])

    return map_slices(texts.join(by_text, "id", "left"), work, "id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 100 bytes or more that occurs earlier in the documents.

    Columns: doc_id, n_bytes, n_removed (bytes), n_spans (removed runs), kept_sha256 (of what is left).
    """
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
