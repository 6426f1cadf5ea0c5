"""The mix meets its targets, repeats no document too often and gives the same rows again."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from genoflux.llm import source_mix


def test_targets_share_the_excess():
    assert source_mix.share_targets([100, 100, 100], [1, 1, 1]) == pytest.approx([100, 100, 100])
    assert source_mix.share_targets([10, 100, 190], [4, 1, 1]) == pytest.approx([30, 135, 135])
    assert source_mix.share_targets([1, 10, 989], [100, 100, 1]) == pytest.approx([3, 30, 967])
    assert source_mix.share_targets([0, 5], [1, 1]) == pytest.approx([0, 5])
    assert source_mix.share_targets([], []) == []


def test_splitting_tree_deals_quotas_exactly():
    quotas = [5, 0, 1000, 123456]
    dealt = source_mix.shard_quotas(quotas, 13, seed=4)
    assert dealt.sum(axis=0).tolist() == quotas and (dealt >= 0).all()
    assert np.ptp(dealt.sum(axis=1)) <= 4
    big = source_mix.shard_quotas([3 * 10 ** 12, 10 ** 12], 8, seed=4)
    assert big.sum(axis=0).tolist() == [3 * 10 ** 12, 10 ** 12]
    assert abs(big[:, 1] / big.sum(axis=1) - 0.25).max() < 1e-4


def test_mix_of_odd_documents(spark, odd):
    rows = sorted(source_mix.mixed_documents(spark, odd).collect())
    assert rows == sorted(source_mix.mixed_documents(spark, odd).collect())
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert len(rows) == len(docs)
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len((docs[r.doc_id].text or "").encode().split()) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
        size[source] += r.size
        target[source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.02)


def test_blocks_are_disjoint_and_repeats_come_last(spark):
    rows = [(i, s, "w " * n, 0) for i, (s, n) in enumerate([("a", 500), ("b", 3), (None, 700), ("b", 0), ("c", 64)])]
    docs = spark.createDataFrame(rows + rows[:1] + [(9, "a", None, 0)], "doc_id long, source string, text string, shard int")
    documents, blocks = source_mix.mix_sources(docs, lambda place: 1.0, shard_blocks=4)
    assert documents.count() == 6
    counts = defaultdict(int)
    for r in blocks.collect():
        counts[r.id, r.first_word] += 1
    for source in {0: "a", 2: None}:
        own = [n for (i, _), n in counts.items() if i == source]
        assert max(own) - min(own) <= 1
    assert max(counts.values()) <= 3
    none = source_mix.taken_words(*source_mix.mix_sources(docs.limit(0), lambda place: 1.0))
    assert none.count() == 0
