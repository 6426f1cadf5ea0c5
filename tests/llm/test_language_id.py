"""Forward-backward equals enumeration, and held-out documents get their own language."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from genoflux.llm import language_id


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(3)
    scores, transitions, bounds = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([0, 4, 5, 9])
    words, pairs = np.zeros((9, 3)), np.zeros((3, 3))
    for a, b in zip(bounds[:-1], bounds[1:]):
        paths = list(itertools.product(range(3), repeat=b - a))
        weight = np.array([np.exp(sum(scores[a + i, y] for i, y in enumerate(p)) + sum(transitions[x, y] for x, y in zip(p, p[1:]))) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for i, y in enumerate(p):
                words[a + i, y] += w
            for x, y in zip(p, p[1:]):
                pairs[x, y] += w
    found, found_pairs = language_id.forward_backward(scores, transitions, bounds)
    assert found == pytest.approx(words) and found_pairs == pytest.approx(pairs)


def test_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == 1000 and {r.lang_pred for r in found} == {"en", "de", "fr", "es"}
    for unseen in (True, False):
        rows = [r for r in found if r.held_out == unseen]
        assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in found)


def test_words_of_switched_text_and_odd_rows(spark):
    # Two made-up languages with their own endings.
    rows = [("kana mora sita rona kina", "a"), ("bulk dorn felg musk tarn", "b")] * 20
    model = language_id.fit_language_model(rows, rounds=15)
    texts = [None, "", "12 !? 3", "rona kina", "KANA\nmora, bulk dorn felg tarn", " x " * 500]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, model).collect()}
    assert [found[i] for i in range(3)] == [("und", 0.0)] * 3
    assert found[3][0] == "a" and found[3][1] > 0.9
    assert found[4][0] == "b" and 0.5 < found[4][1] < 0.85
    assert language_id.identify_languages(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in language_id.identify_languages(docs, language_id.fit_language_model([])).collect()} == {"und"}


def test_odd_tables(spark, odd):
    found = language_id.document_languages(spark, odd).collect()
    assert len(found) == spark.read.parquet(f"{odd}/documents.parquet").count()
