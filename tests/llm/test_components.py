"""Rows that share a key are compared with each other, however few or many they are."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from genoflux.llm import components


def test_keys_are_never_parted():
    keys = np.repeat(np.arange(40), np.arange(40) % 7)
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[i:i + 3])], ["key"]) for i in range(0, len(keys), 3)]
    found = [b.column("key").to_pylist() for b in components.whole_keys(iter([batches[0].slice(0, 0), *batches]))]
    assert sum(found, []) == keys.tolist() and all(not set(a) & set(b) for a, b in itertools.combinations(found, 2))


def test_close_pairs_of_small_and_large_keys(spark):
    def close(size_a, size_b):
        return 7 + size_a * size_b

    rng = np.random.default_rng(7)
    sketches = [int(base) ^ int(flip) for base in rng.integers(0, 1 << 62, 30) for flip in 1 << rng.integers(0, 6, 10)]
    rows = [(key, int(i), n, int(i) % 90, 1, [sketches[i]])
            for key, n in enumerate([2, 3, 5, 64, 65, 200, 1] * 3) for i in rng.choice(300, n, replace=False)]
    members = spark.createDataFrame(rows, "key long, id long, n long, part long, size long, sketch array<long>")
    apart = {(a[1], b[1]): (a[5][0] ^ b[5][0]).bit_count() for a, b in itertools.permutations(rows, 2)
             if a[0] == b[0] and a[1] < b[1] and a[3] != b[3]}
    expected = {pair for pair, bits in apart.items() if bits <= 8}
    assert {(r.a, r.b) for r in components.close_pairs(members, close, nearest=False).collect()} == expected
    found = {(r.a, r.b) for r in components.close_pairs(members, close, nearest=True).collect()}
    assert found <= expected and {b for _, b in found} == {b for _, b in expected}


def test_rows_of_shared_keys_are_shuffled_once(spark, capsys):
    keys = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 9), (5, 9), (6, 9)], "id long, key long")
    shared = components.shared_keys(keys)
    capsys.readouterr()
    shared.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(map(tuple, shared.collect())) == [(7, 1, 2), (7, 2, 2), (9, 4, 3), (9, 5, 3), (9, 6, 3)]
