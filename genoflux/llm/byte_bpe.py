"""Byte-level BPE encoding and decoding of whole texts.

Texts up to ``chunk_chars`` are encoded where they lie. Longer ones are cut into overlapping
chunks that tasks split by the pattern in parallel. Two neighbouring chunks are stitched at
the first split boundary both find in their overlap: from there on they agree, because a
match of the pattern depends only on the text from its start. The pieces between stitches are
encoded in parallel and their ids joined in order. Where an overlap holds no common boundary
(a run of letters longer than the overlap), the rest of that text is encoded as one piece, so
the ids always equal those of the undivided text.

Token ids travel as binary columns of little-endian unsigned 32-bit integers. Null and empty
texts have no ids. Equal long texts are encoded once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.window import Window

from genoflux.llm.pieces import PieceEncoder
from genoflux.llm.text_arrays import binary_array, map_slices, ragged_take, text_bytes

# The split pattern of the vocabulary: its matches are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# Of texts encoded, or ids decoded, at a time: encoding and decoding share an executor's memory.
CODED_BYTES = 1_000_000


def default_ranks_path() -> str:
    """The multilingual rank file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    """The rank file, read once by the caller and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def _ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


def _with_column(df: DataFrame, name: str) -> StructType:
    return StructType([f for f in df.schema.fields if f.name != name] + [StructField(name, BinaryType())])


def _append(batch: pa.RecordBatch, name: str, values: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    kept = [i for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [binary_array(values, offsets).cast(pa.binary())],
                                      [batch.schema.names[i] for i in kept] + [name])


def _encode_in_place(df: DataFrame, ranks: bytes, text_col: str) -> DataFrame:
    """``df`` with ``token_ids`` of each text, encoded as one piece of text."""
    encoders: list[PieceEncoder] = []

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not encoders:
            encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(ranks), special_tokens={})
            encoders.append(PieceEncoder(lambda pieces: [encoding.encode_ordinary(p.decode()) for p in pieces]))
        ids, offsets = encoders[0](*text_bytes(batch.column(text_col)))
        yield _append(batch, "token_ids", ids.view(np.uint8), offsets * 4)

    return map_slices(df, work, _with_column(df, "token_ids"), text_col, CODED_BYTES)


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text; an older ``token_ids`` is replaced."""
    docs = docs.drop("token_ids") if "token_ids" in docs.columns else docs
    size = F.coalesce(F.char_length(text_col), F.lit(0))
    short = _encode_in_place(docs.where(size <= chunk_chars), ranks, text_col)
    long = docs.where(size > chunk_chars).select(F.struct(*docs.columns).alias("row"), F.sha2(text_col, 256).alias("key"))
    texts = long.select("key", F.col("row")[text_col].alias("text")).dropDuplicates(["key"])
    ids = _encode_chunked(texts, ranks, chunk_chars, overlap_chars)
    return short.unionByName(long.join(ids, "key").select("row.*", "token_ids"))


def _encode_chunked(texts: DataFrame, ranks: bytes, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """(key, token_ids) of long texts (key, text), their chunks spread over all tasks."""
    chunks = (texts.select("key", "text", F.explode(F.sequence(F.lit(0), F.floor((F.char_length("text") - 1) / chunk_chars).cast("int"))).alias("no"))
              .select("key", "no", F.substring("text", F.col("no") * chunk_chars + 1, F.lit(chunk_chars + overlap_chars)).alias("text")))
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = chunks.repartition(partitions, "key", "no").mapInArrow(
        _boundary_finder(chunk_chars, overlap_chars), "key string, no int, text string, head array<int>, tail array<int>")
    # The first boundary that both neighbours find, counted from the start of the later chunk;
    # after a border without one, no later border is trusted either.
    in_order = Window.partitionBy("key").orderBy("no")
    stitched = (split
                .withColumn("cut", F.when(F.col("no") == 0, 0).otherwise(F.array_min(F.array_intersect(F.lag("tail").over(in_order), "head"))))
                .withColumn("cut", F.when(F.count(F.when(F.col("cut").isNull(), 1)).over(in_order) == 0, F.col("cut")))
                .withColumn("next_cut", F.coalesce(F.lead("cut").over(in_order), F.lit(0)))
                .withColumn("last", F.lead("no").over(in_order).isNull())
                .withColumn("piece", F.max(F.when(F.col("cut").isNotNull(), F.col("no"))).over(in_order)))
    start = F.coalesce("cut", F.lit(0))
    parts = stitched.select("key", "piece", "no", F.substring(
        "text", start + 1, F.when(F.col("last"), chunk_chars + overlap_chars).otherwise(F.col("next_cut") + chunk_chars - start)).alias("text"))
    pieces = parts.groupBy("key", "piece").agg(F.array_sort(F.collect_list(F.struct("no", "text"))).alias("parts")).select(
        "key", "piece", F.array_join("parts.text", "").alias("text"))
    encoded = _encode_in_place(pieces, ranks, "text").select("key", "piece", F.hex("token_ids").alias("ids"))
    return encoded.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts")).select(
        "key", F.unhex(F.array_join("parts.ids", "")).alias("token_ids"))


def _boundary_finder(chunk_chars: int, overlap_chars: int):
    """Adds the split boundaries within the overlaps at both ends of a chunk, from the overlap's start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text").to_pylist():
                # A match that touches the end of the chunk might go on, so it proves nothing.
                starts = [m.start() for m in pattern.finditer(text) if m.end() < len(text)]
                heads.append([s for s in starts if s < overlap_chars])
                tails.append([s - chunk_chars for s in starts if s >= chunk_chars])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                [*batch.schema.names, "head", "tail"])

    return run


def decode_ids(df: DataFrame, ranks: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded``: the bytes of each row's tokens, concatenated."""
    pools: list[tuple[np.ndarray, np.ndarray]] = []

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not pools:
            tokens = [token for token, _ in sorted(_ranks(ranks).items(), key=lambda item: item[1])]
            pools.append((np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])))
        pool, bounds = pools[0]
        data, offsets = text_bytes(batch.column(ids_col))
        ids = np.frombuffer(data.tobytes(), "<u4")
        lengths = np.diff(bounds)[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        yield _append(batch, "decoded", ragged_take(pool, bounds[ids], lengths), ends[offsets // 4])

    return map_slices(df, work, _with_column(df, "decoded"), ids_col, CODED_BYTES)


def encoded_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers),
    decoded_sha256 (of the decoded bytes).
    """
    ranks = read_ranks(ranks_path or default_ranks_path())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, ranks).select("doc_id", "token_ids"), ranks)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
