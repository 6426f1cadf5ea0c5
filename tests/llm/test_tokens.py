"""Token ids equal those of the tokenizer libraries on whole texts, and files give them back."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from genoflux.llm import byte_bpe, token_records
from genoflux.llm.pieces import PieceEncoder
from genoflux.llm.text_arrays import text_bytes

TEXTS = [None, "", " ", "a", "one  two\n\n three\t four ", "Don't stop, it's 12 o'clock  ", "é è  x  　 y 東京 ñ ß",
         "x" * 500 + " y", "\n" * 300 + "end", ("word " * 40 + "l'été  is 100% over...\r\n") * 8, "<|endoftext|> is text", " lead", "tail \n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, "a", "repeated"), (9, TEXTS[9], "repeated")]
    return spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)


@pytest.mark.parametrize("chunk,overlap", [(1 << 16, 1 << 10), (100, 20), (37, 9)])
def test_byte_bpe_equals_the_library_and_decodes(docs, chunk, overlap):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe._ranks(ranks), special_tokens={})
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks, chunk_chars=chunk, overlap_chars=overlap), ranks).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or ""), row.text
        assert bytes(row.decoded) == (row.text or "").encode()
        assert row.key in ("extra", "repeated")


def test_encoded_documents_of_the_odd_tables(spark, odd):
    found = {r.doc_id: r for r in byte_bpe.encoded_documents(spark, odd).collect()}
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(texts)
    assert all(found[r.doc_id].decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest() for r in texts)


def test_records_hold_the_library_ids_in_order(spark, docs, out_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        index = token_records.write_token_records(docs, file.read(), f"{out_dir}/records")
    found = token_records.read_token_records(index.orderBy("n_tokens")).collect()
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert sorted((r.id, bytes(r.token_ids)) for r in found) == sorted(
        (i, np.array([*library.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in texts)


def test_stored_documents_follow_each_other(spark, odd, out_dir):
    found = sorted(token_records.stored_documents(spark, odd, out_dir=f"{out_dir}/records").collect())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    before = 0
    for row in found:
        ids = np.array([*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)
    assert len(found) == len(texts)


def test_pieces_have_the_ids_of_the_whole_text():
    draw = random.Random(5)
    parts = ["the", "été", " ", " ", "\n", "\t", ".", ",", "!", "'s", "'", "12", "×", "÷", "\u00a0", "\u2003", "\u3000", "東", "\u0301", "²", "<|endoftext|>", "\x1c", "\r\n"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = byte_bpe._ranks(byte_bpe.read_ranks(byte_bpe.default_ranks_path()))
    other = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    data, offsets = text_bytes(pa.array(texts))
    for encode, whole in ((token_records.piece_encoder(library), lambda t: library.encode(t, add_special_tokens=False).ids),
                          (lambda pieces: [other.encode_ordinary(p.decode()) for p in pieces], other.encode_ordinary)):
        ids, bounds = PieceEncoder(encode)(data, offsets)
        for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
            assert ids[a:b].tolist() == whole(text), repr(text)


def test_damaged_records_are_refused():
    record = token_records.frame(b"payload")
    assert token_records.unframe(record) == b"payload"
    for place in range(len(record)):
        damaged = bytearray(record)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bytes(damaged))


def test_empty_tables(spark, docs, out_dir):
    none = docs.limit(0)
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(none, ranks), ranks).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        assert token_records.read_token_records(token_records.write_token_records(none, file.read(), f"{out_dir}/none")).count() == 0
