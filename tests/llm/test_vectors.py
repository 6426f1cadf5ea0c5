"""Vector groups and searches equal brute force, also with unusable vectors and ties."""

from __future__ import annotations

import numpy as np
import pytest

from genoflux.llm import near_vectors, vector_search
from genoflux.llm.vector_arrays import usable_vectors


def embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    good = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and None not in r.embedding
            and np.isfinite(r.embedding).all() and np.any(r.embedding)}
    return [r.vec_id for r in rows], good


@pytest.fixture(scope="module")
def crowded(spark, odd, tmp_path_factory):
    """The odd vectors, and made-up ones: copies, scaled copies, a dense group and unusable rows."""
    folder = str(tmp_path_factory.mktemp("vectors"))
    rng = np.random.default_rng(6)
    centre = rng.normal(size=64)
    rows = [(10_000 + i, (centre + rng.normal(size=64) * s).tolist()) for i, s in enumerate(rng.uniform(0, 0.6, 150))]
    rows += [(20_000, rows[0][1]), (20_001, rows[0][1]), (20_020, [2 * x for x in rows[0][1]]), (20_003, None), (20_004, [0.0] * 64),
             (20_005, [float("nan")] * 64), (20_006, [None] * 64), (20_007, []), (20_008, [float("inf")] + [0.0] * 63)]
    extra = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").union(extra).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_groups_equal_brute_force(spark, crowded):
    ids, good = embeddings(spark, crowded)
    names = np.array(list(good))
    unit = np.stack(list(good.values()))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    low = names.copy()
    while True:
        lower = np.array([low[row].min() for row in linked])
        if (lower == low).all():
            break
        low = lower
    expected = {i: (0, i) for i in ids} | {int(n): (int(row.sum()) - 1, int(m)) for n, row, m in zip(names, linked, low)}
    found = near_vectors.near_duplicate_vectors(spark, crowded).collect()
    assert len(found) == len(ids)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_split_cells_count_each_link_once(spark, crowded):
    vectors = usable_vectors(spark.read.parquet(f"{crowded}/embeddings.parquet"), "vec_id", "embedding")
    whole, split = ({r.id: r["sum(links)"] for r in near_vectors.link_vectors(vectors, held_rows=n).groupBy("id").sum("links").collect()} for n in (4096, 7))
    assert whole == split


@pytest.mark.parametrize("shard_rows", [8192, 100])
def test_search_equals_brute_force(spark, crowded, shard_rows):
    _, good = embeddings(spark, crowded)
    names, values = np.array(list(good)), np.stack(list(good.values()))
    vectors = usable_vectors(spark.read.parquet(f"{crowded}/embeddings.parquet"), "vec_id", "embedding")
    found = vector_search.search_vectors(vectors, vectors.where("id % 20 = 0"), shard_rows=shard_rows).orderBy("query_id", "rank").collect()
    expected = []
    for query in sorted(n for n in names if n % 20 == 0):
        scores = (values * good[query]).sum(axis=1)
        order = [i for i in np.lexsort((names, -scores)) if names[i] != query][:20]
        expected += [(query, rank + 1, names[i], scores[i]) for rank, i in enumerate(order)]
    assert [tuple(r)[:3] for r in found] == [e[:3] for e in expected]
    assert [r.score for r in found] == pytest.approx([e[3] for e in expected], rel=1e-12)


def test_tree_without_relaxation_is_exact_and_relaxed_search_finds_most():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 8))
    tree = vector_search.VantageTree(np.arange(3000), vectors, leaf_rows=20)
    truth = np.argsort(-(vectors[:100] @ vectors.T) - np.where(np.eye(100, 3000) > 0, -np.inf, 0), axis=1)[:, :10]
    exact = tree.search(np.arange(100), vectors[:100], 10, 1.0)[0]
    relaxed = tree.search(np.arange(100), vectors[:100], 10, 1.5)[0]
    assert (np.sort(exact) == np.sort(truth)).all()
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(relaxed, truth)]) >= 0.9


def test_empty_tables(spark, crowded, out_dir):
    spark.read.parquet(f"{crowded}/embeddings.parquet").limit(0).write.parquet(f"{out_dir}/embeddings.parquet")
    assert near_vectors.near_duplicate_vectors(spark, out_dir).count() == 0
    assert vector_search.nearest_vectors(spark, out_dir).count() == 0
