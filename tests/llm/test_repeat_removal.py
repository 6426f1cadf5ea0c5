"""Removed bytes equal those of a plain search for earlier strings."""

from __future__ import annotations

import hashlib
import random

import pytest

from genoflux.llm import repeat_removal


def brute_force(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, int, int, str]]:
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = b"\x01" * length
            seen.add(data[p:p + length])
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    return out


def removed(frame) -> dict[int, tuple[int, int, int, str]]:
    return {r.id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in frame.collect()}


@pytest.mark.parametrize("length,anchor,letters", [(100, 24, "abcdefgh"), (12, 5, "ab"), (20, 6, "aé")])
def test_equals_plain_search(spark, length, anchor, letters):
    draw = random.Random(length)
    passages = ["".join(draw.choices(letters, k=draw.randint(length // 2, 4 * length))) for _ in range(12)]
    texts: dict[int, str | None] = {1: None, 2: "", 3: "a" * (3 * length), 4: "ab" * length, 5: "x" * (length - 1), 6: "x" * length}
    for i in range(7, 60):
        texts[i] = "".join(draw.choice(passages)[draw.randint(0, 9):] + "".join(draw.choices(letters, k=draw.randint(0, length))) for _ in range(draw.randint(1, 4)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, spans string").repartition(3)
    assert removed(repeat_removal.remove_repeats(docs, length, anchor)) == brute_force(texts, length)


def test_odd_and_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeat_removal.documents_without_repeats(spark, odd).collect()}
    assert found == brute_force({r.doc_id: r.text for r in docs.collect()}, 100)
    assert repeat_removal.remove_repeats(docs.limit(0)).count() == 0


def test_phrase_in_very_many_texts_is_compared_in_parts(spark, monkeypatch):
    draw = random.Random(5)
    phrase, before = "".join(draw.choices("abcdefgh", k=90)), ["".join(draw.choices("abcdefgh", k=80)) for _ in range(2500)]
    texts: dict[int, str | None] = {i: draw.choice(before) + phrase + "".join(draw.choices("abcdefgh", k=80)) for i in range(4000)}
    together, compare = [], repeat_removal._repeated_in_contexts

    def watched(contexts, length):
        together.extend(r["count"] for r in contexts.groupBy("anchor_hash").count().collect())
        return compare(contexts, length)

    monkeypatch.setattr(repeat_removal, "_repeated_in_contexts", watched)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert removed(repeat_removal.remove_repeats(docs)) == brute_force(texts, 100)
    assert max(together, default=0) <= 2000
