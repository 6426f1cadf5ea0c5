"""Packed sequences hold every id of the tokenizer library once, without gaps."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from genoflux.llm.packing import pack_pieces, packed_documents, shortest_pack_first, token_pieces
from genoflux.llm.text_arrays import text_bytes
from genoflux.llm.word_tokens import WordTokenizer


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def check_sequences(rows, size: int) -> int:
    """Pieces fill each sequence from 0 without gaps; returns the free room in all of them."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    room = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= size
        room += size - at
    return room


def test_ids_equal_the_library(tokenizer):
    draw = random.Random(5)
    parts = ["the", "The", "été", "É", " ", " ", "\n", "\t", ".", ",", "!", "'s", "'", "'LL", "12", "×", "÷", " ", "東", "́", "²",
             "<|endoftext|>", "<|ENDOFTEXT|>", "\x1c", "\r\n", "ß", "K", "-", "(", "İ", "Σ", "ﬁ", "<", "|", "_", "\x85", "̈"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(5000))]
    library = Tokenizer.from_str(tokenizer)
    for some in (texts, [t for t in texts if "<|" not in (t or "")]):
        ids, bounds = WordTokenizer(tokenizer)(*text_bytes(pa.array(some)))
        for text, a, b in zip(some, bounds[:-1], bounds[1:]):
            assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_pieces_hold_whole_documents(spark, tokenizer):
    texts = [None, "", "one two", "word " * 700, "x. " * 50, "1" * 333]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(2, "one two", 1)], "doc_id long, text string, length int")
    found = pack_pieces(token_pieces(docs.repartition(3), tokenizer, size=100), size=100).collect()
    check_sequences(found, 100)
    library = Tokenizer.from_str(tokenizer)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r.start, bytes(r.token_ids)) for r in found if r.id == i)
        assert {r.doc_tokens for r in found if r.id == i} == {len(ids)}
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == ids * (2 if i == 2 else 1)


def test_packed_documents_waste_little(spark, odd, tokenizer):
    found = packed_documents(spark, odd).collect()
    room = check_sequences(found, 2048)
    assert room < 0.01 * sum(r.length for r in found)
    library = Tokenizer.from_str(tokenizer)
    pieces = {(r.doc_id, r.start): r for r in found}
    for row in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").limit(100).collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 2048):
            piece = pieces[row.doc_id, start]
            assert (piece.ids_crc32, piece.doc_tokens) == (zlib.crc32(ids[start:start + 2048].tobytes()), len(ids))


def test_placing_counts_places_every_piece():
    draw = random.Random(1)
    for size in (7, 64):
        for _ in range(50):
            histogram = {n: draw.randrange(1, 60) for n in draw.sample(range(1, size + 1), draw.randrange(1, size))}
            ranks, filled = defaultdict(list), defaultdict(list)
            for length, rank, count, first, offset in shortest_pack_first(histogram, size):
                ranks[length] += range(rank, rank + count)
                for i in range(count):
                    filled[first + i].append((offset, length))
            assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}
            for pieces in filled.values():
                pieces.sort()
                assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and pieces[0][0] == 0
                assert sum(n for _, n in pieces) <= size
    # A billion short pieces fill whole sequences.
    places = shortest_pack_first({10: 10 ** 9}, 2048)
    assert len(places) <= 2 * 204 and max(first + count for _, _, count, first, _ in places) == -(-10 ** 9 // 204)


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(docs, tokenizer)).count() == 0
