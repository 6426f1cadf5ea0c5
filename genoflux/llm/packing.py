"""Packing documents of any length into training sequences of a fixed size with little padding.

A document's token ids are cut into pieces: whole sequences, then what is left. Only the
histogram of piece lengths, at most one count per length, reaches the driver. There the lengths
are placed from the longest to the shortest, each into the open sequences that hold least so far
(shortest pack first). Sequences filled alike are one pattern with a count, so placing a billion
pieces costs as much as placing a thousand. Pieces then find their sequence by their rank among
the pieces of their length.

Null and empty texts are packed as their end id. Documents that share an id are packed one by one.
An empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoflux.llm.text_arrays import binary_array, map_slices, text_bytes
from genoflux.llm.word_tokens import WordTokenizer
from genoflux.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENISED_BYTES = 12_000_000


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and its end id, cut into pieces of at most ``size``.

    ``tokenizer`` is the content of a tokenizers JSON. Columns: id, start (ids of the document
    before the piece), length, doc_tokens, token_ids (little-endian unsigned 32-bit integers),
    task and number (the piece's place among those of its length in that task).
    """
    seen: dict[str, np.ndarray] = {}

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not seen:
            seen["counts"], seen["encoder"] = np.zeros(size + 1, np.int64), WordTokenizer(tokenizer)
        ids, bounds = seen["encoder"](*text_bytes(batch.column("text")))
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        bounds = bounds + np.arange(len(bounds))
        tokens = np.diff(bounds)
        pieces = -(-tokens // size)
        row = np.repeat(np.arange(len(tokens)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
        length = np.minimum(tokens[row] - start, size)
        order = np.argsort(length, kind="stable")
        first = np.searchsorted(length[order], length)
        number = np.empty(len(row), np.int64)
        number[order] = np.arange(len(row))
        number += seen["counts"][length] - first
        seen["counts"] += np.bincount(length, minlength=size + 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(tokens[row]),
             binary_array(ids.view(np.uint8), 4 * np.append(bounds[row] + start, bounds[-1])).cast(pa.binary()),
             pa.array(np.full(len(row), TaskContext.get().partitionId(), np.int32)), pa.array(number)],
            ["id", "start", "length", "doc_tokens", "token_ids", "task", "number"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_slices(rows, cut, f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
                                 "token_ids binary, task int, number long", slice_bytes=TOKENISED_BYTES)


def shortest_pack_first(histogram: Mapping[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces of a length histogram, as (length, first rank, count, first sequence, offset).

    ``count`` pieces of a length, from a rank on, lie at ``offset`` in as many sequences that
    follow each other.
    """
    places: list[tuple[int, int, int, int, int]] = []
    patterns: dict[int, list[tuple[int, int]]] = {}  # free room -> (first sequence, how many)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = max(patterns, default=0)
            if room >= length:
                first, count = patterns[room].pop()
                taken = min(count, left)
                if taken < count:
                    patterns[room].append((first + taken, count - taken))
                elif not patterns[room]:
                    del patterns[room]
                places.append((length, rank, taken, first, size - room))
                patterns.setdefault(room - length, []).append((first, taken))
                rank, left = rank + taken, left - taken
                continue
            # Nothing open has room: each new sequence takes as many of this length as it can hold.
            copies = min(size // length, left)
            opened = left // copies
            for copy in range(copies):
                places.append((length, rank + copy * opened, opened, sequences, copy * length))
            patterns.setdefault(size - copies * length, []).append((sequences, opened))
            sequences, rank, left = sequences + opened, rank + copies * opened, left - copies * opened
    return places


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` there; the sequences have no gaps.

    ``pieces`` is ``token_pieces``, with or without the ids and with any further columns. It is
    stored once; drop wide columns that aren't needed, as the rows may be shuffled.
    """
    spark = pieces.sparkSession
    stored = cut_lineage(pieces)
    counts = cut_lineage(stored.groupBy("task", "length").agg(F.count(F.lit(1)).alias("_n")))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = spark.createDataFrame(shortest_pack_first(histogram, size),
                                   "_length long, _rank long, _count long, _sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    rank = F.col("_base") + F.col("number")
    found = stored.join(bases, ["task", "length"]).join(
        places, (F.col("length") == F.col("_length")) & (rank >= F.col("_rank")) & (rank < F.col("_rank") + F.col("_count")))
    return found.select(*[stored[c] for c in pieces.columns if c not in ("task", "number", "length")], "length",
                        (F.col("_sequence") + rank - F.col("_rank")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens.

    Columns: doc_id, start, length, ids_crc32 (of the piece's ids as little-endian 32-bit
    integers), doc_tokens, sequence_id, offset.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
    return packed.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
