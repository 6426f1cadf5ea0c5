"""Groups of near copies equal those of a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from genoflux.llm import jaccard_join
from genoflux.llm.components import connected_components


def brute_force(texts: dict[int, str | None], percent: int, words: int) -> dict[int, tuple[int, int]]:
    sets, parent = {}, {i: i for i in texts}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.mark.parametrize("percent,words", [(90, 3), (80, 5), (50, 1)])
def test_groups_equal_brute_force(spark, percent, words):
    draw = random.Random(percent)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n", 4: "one", 5: "ONE ", 6: "one two", 7: "Two one", 8: "É é", 9: "é É", 10: "x y z"}
    for _ in range(14):
        base = [draw.choice("abcdefghijklmnopqrstuvwxyz") * draw.randint(1, 3) for _ in range(draw.choice([4, 12, 60, 300]))]
        for _ in range(draw.randint(1, 12)):
            for _ in range(draw.randint(0, max(1, len(base) // 50))):
                base[draw.randrange(len(base))] = "new" + str(draw.randrange(99))
            texts[len(texts) + 1] = draw.choice([" ", "\n", "  "]).join(base)
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[3:6], "doc_id long, text string, component string")
    found = jaccard_join.similar_groups(docs, percent, words).collect()
    assert len(found) == len(rows) + 3
    assert {r.id: (r.size, r.component) for r in found} == brute_force(texts, percent, words)


def test_odd_and_empty_tables(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = jaccard_join.near_copies(spark, odd).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts, 90, 3)
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1, 30)] + [(50, 50), (None, 3), (200, 199), (199, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 30)}, 200: 199, 199: 199}


def test_few_words_in_all_texts_together():
    for texts in ([""], ["one"], ["one two", None], ["one two", "Three"], ["one two three four"]):
        for words in (1, 3, 5):
            alone = [jaccard_join.shingle_sets(pa.array([t, "far more words than a shingle has"], pa.string()), words)[0] for t in texts]
            found = jaccard_join.shingle_sets(pa.array(texts, pa.string()), words)
            assert [s.tolist() for s in found] == [s.tolist() for s in alone], (texts, words)


def test_long_unrelated_texts_are_not_compared(spark, monkeypatch):
    # Made up for the test: long texts of random words, one of them with a near copy.
    draw = random.Random(3)
    words = [[str(draw.randrange(10 ** 9)) for _ in range(6000)] for _ in range(12)]
    words.append([w if i % 60 else "new" for i, w in enumerate(words[4])])
    compared = []

    def possible_links(pairs, nodes, percent):
        compared.extend(map(tuple, pairs.collect()))
        return pairs

    monkeypatch.setattr(jaccard_join, "possible_links", possible_links)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "doc_id long, text string")
    found = {r.id: r.component for r in jaccard_join.similar_groups(docs, 80, 5).collect()}
    assert found == {**{i: i for i in range(12)}, 12: 4}
    assert set(compared) == {(4, 12)}
