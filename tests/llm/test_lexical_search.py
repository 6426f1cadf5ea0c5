"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from genoflux.llm import lexical_search
from genoflux.llm.lexical_search import documents_for_benchmark, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs: list[tuple[int, str | None]], query: str | None, k: int) -> list[tuple[int, int]]:
    """(score, id) of the best documents, every one scored in plain integers."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    scores = []
    for i, c in counts:
        m = 25 + 75 * sum(c.values()) * n // max(1, total)
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in terms(query) if c[t])
        if score > 0:
            scores.append((-score, i))
    return [(-s, i) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("postings,block", [(2_000_000, 8_000_000), (500, 300)])
def test_search_equals_scoring_everything(spark, monkeypatch, postings, block):
    monkeypatch.setattr(lexical_search, "INDEXED_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", block)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(150)] + ["The", "THE", "été", "Été", "a-b", "x_y", "12", "東京", " "]
    odds = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, odds, k=draw.choice((1, 5, 60, 400))))) for i in range(600)]
    docs += [(700, None), (701, ""), (702, "!!!"), *((i, docs[5][1]) for i in range(710, 760)), (5, docs[5][1])]
    queries = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 30)))) for i in range(25)] + [(30, None), (31, "unknown"), (32, docs[5][1])]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                             spark.createDataFrame(queries, "item_id long, text string"), k=7).collect()
    got = {i: [(r.score, r.id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == i] for i, _ in queries}
    for i, query in queries:
        assert got[i] == ranked(docs, query, 7), i
    assert all(r.rank in range(1, 8) for r in found)


def test_benchmark_items_over_the_odd_tables(spark, odd):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    items = spark.read.parquet(f"{odd}/benchmark.parquet").collect()
    found = documents_for_benchmark(spark, odd).collect()
    for item in items[:5]:
        assert [(r.score, r.doc_id) for r in sorted(found, key=lambda r: r.rank) if r.item_id == item.item_id] == ranked(docs, item.text, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
