"""Length-delimited binary files of token ids, with an offset index for shuffled reads.

A record frames one document's ids:

    length of the payload   unsigned 64-bit, little-endian
    masked CRC-32 of the 8 length bytes
    payload                 ids as unsigned 16-bit integers, or 32-bit if the vocabulary needs it
    masked CRC-32 of the payload

Records lie in ascending id order within a file, and files follow each other in that order.
The index, a Parquet table beside the files, names each record's file, offset and length, so a
reader can fetch records in any order. A file counts only if the index names it: a task that
is repeated writes a new file, and what a lost task left behind is never read.

Null and empty texts give records with the end id only. Documents that share an id lie in
the order of their texts.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from genoflux.llm.pieces import PieceEncoder
from genoflux.llm.text_arrays import SLICE_BYTES, binary_array, text_bytes
from genoflux.session import new_run_dir

END_ID = 2
HEAD = "<QI"  # payload length and its checksum
HEAD_BYTES, TAIL_BYTES = 12, 4


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and offset so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    size = struct.pack("<Q", len(payload))
    return size + struct.pack("<I", masked_crc(size)) + payload + struct.pack("<I", masked_crc(payload))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ``ValueError`` where a length or checksum is wrong."""
    size, crc = struct.unpack_from(HEAD, record)
    payload = record[HEAD_BYTES:HEAD_BYTES + size]
    if masked_crc(record[:8]) != crc or len(record) != HEAD_BYTES + size + TAIL_BYTES:
        raise ValueError("damaged record length")
    if masked_crc(payload) != struct.unpack_from("<I", record, HEAD_BYTES + size)[0]:
        raise ValueError("damaged record payload")
    return payload


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def write_token_records(docs: DataFrame, tokenizer: str, out_dir: str, end_id: int = END_ID,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``docs`` with a tokenizers JSON (its content) and write record files to ``out_dir``.

    Returns the stored index: id, file, file_no, offset, length, start_in_file (ids before the
    record in its file), n_tokens. ``out_dir`` must be a folder that all executors share.
    """
    spark = docs.sparkSession
    ordered = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "id").sortWithinPartitions("id", "text"))
    id_type = ordered.schema["id"].dataType.simpleString()
    index = ordered.mapInArrow(_writer(tokenizer, out_dir.rstrip("/"), end_id),
                               f"id {id_type}, file string, offset long, length long, start_in_file long, n_tokens long, width int")
    index.write.parquet(f"{out_dir.rstrip('/')}/index")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/index")


def piece_encoder(library: Tokenizer) -> Callable[[list[bytes]], list]:
    """A function that gives the ids of each piece.

    With a byte-level tokenizer a word of letters, with or without a leading space, is one match
    of the split pattern, so the merges are asked directly; that saves the library's tracking
    of offsets. Everything else takes the library's whole path.
    """
    plain = (isinstance(library.pre_tokenizer, pre_tokenizers.ByteLevel) and not library.pre_tokenizer.add_prefix_space
             and library.normalizer is None)
    # Byte-level vocabularies write printable bytes as themselves and others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}

    def encode(pieces: list[bytes]) -> list:
        found, rest = [None] * len(pieces), []
        for i, piece in enumerate(pieces):
            text = piece.decode()
            if plain and len(piece) < 100 and (text[1:] if text[0] == " " else text).isalpha():
                found[i] = [token.id for token in library.model.tokenize(piece.decode("latin-1").translate(letters))]
            else:
                rest.append((i, text))
        for (i, _), encoding in zip(rest, library.encode_batch_fast([text for _, text in rest], add_special_tokens=False)):
            found[i] = encoding.ids
        return found

    return encode


def _writer(tokenizer: str, out_dir: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library = Tokenizer.from_str(tokenizer)
        width = 2 if max(library.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        encoder = PieceEncoder(piece_encoder(library))
        path, out, at, before = f"{out_dir}/{uuid.uuid4().hex}.tokens", None, 0, 0
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            begin = 0
            while begin < batch.num_rows:
                end = int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, side="right")) - 1
                end = min(max(end, begin + 1), batch.num_rows)
                ids, bounds = encoder(data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin])
                ids = ids.astype(f"<u{width}")
                last = np.array([end_id], f"<u{width}").tobytes()
                records = [frame(ids[a:b].tobytes() + last) for a, b in zip(bounds[:-1], bounds[1:])]
                if out is None:
                    filesystem, local = _open(path)
                    filesystem.create_dir(os.path.dirname(local), recursive=True)
                    out = filesystem.open_output_stream(local)
                out.write(b"".join(records))
                sizes, counts = np.array([len(r) for r in records]), np.diff(bounds) + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(begin, end - begin), pa.array([path] * (end - begin)),
                     pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(before + np.cumsum(counts) - counts),
                     pa.array(counts), pa.array(np.full(end - begin, width, np.int32))],
                    ["id", "file", "offset", "length", "start_in_file", "n_tokens", "width"])
                at, before, begin = at + int(sizes.sum()), before + int(counts.sum()), end
        if out is not None:
            out.close()

    return run


def read_token_records(index: DataFrame) -> DataFrame:
    """The records that rows of an index name: all its columns and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Works on any selection and
    order of index rows; neighbouring rows of a file are fetched in one read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = whole.column("length").to_numpy()
            ends = np.cumsum(lengths)
            begin = 0
            while begin < whole.num_rows:
                end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + SLICE_BYTES)))
                batch = whole.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*batch.columns, _fetch(batch)], [*batch.schema.names, "token_ids"])
                begin = end

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema.fields)
    return index.mapInArrow(run, f"{fields}, token_ids binary")


def _fetch(batch: pa.RecordBatch) -> pa.Array:
    files, widths = batch.column("file").to_pylist(), batch.column("width").to_pylist()
    offsets, lengths = batch.column("offset").to_numpy(), batch.column("length").to_numpy()
    joined = np.array([a == b for a, b in zip(files, files[1:])], bool) & (offsets[1:] == offsets[:-1] + lengths[:-1])
    found = []
    for rows in np.split(np.arange(len(files)), np.flatnonzero(~joined) + 1):
        filesystem, path = _open(files[rows[0]])
        with filesystem.open_input_file(path) as file:
            file.seek(int(offsets[rows[0]]))
            block = file.read(int(lengths[rows].sum()))
        for i in rows:
            at = int(offsets[i] - offsets[rows[0]])
            found.append(np.frombuffer(unframe(block[at:at + int(lengths[i])]), f"<u{widths[i]}").astype("<u4").tobytes())
    return pa.array(found, pa.binary())


def stored_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to record files, read the files back and sum them up.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the end id),
    ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = write_token_records(docs, tokenizer, out_dir or new_run_dir(spark, "token_records"))
    # One row per file: the ids in all files before it.
    files = index.groupBy("file").agg(F.min("id").alias("first"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    read = read_token_records(index).select("id", "file", "start_in_file", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                                            F.crc32("token_ids").alias("ids_crc32"))
    return read.join(bases, "file").select(F.col("id").alias("doc_id"), (F.col("base") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
