"""Weight tables: newest-fit merging, partition-wise upserts, release files, resume lists
and skew-proof ordering."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

from pyspark.sql import functions as F

from genoflux.operators.ordering import ordered_rank
from genoflux.operators.weights import latest_fits, merge_chromosome_weights, pending_fits

SCHEMA = "study string, chrom string, snp string, pos bigint, a1 string, a2 string, weight double, fitted_at timestamp"
OLD = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
NEW = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def fits(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_fit_wins_whatever_the_order(spark):
    rows = [("S", "1", "a", 1, "A", "G", 1.0, NEW), ("S", "1", "b", 2, "A", "G", 2.0, OLD),
            ("S", "1", "c", 3, "A", "G", 3.0, OLD), ("S", "2", "d", 4, "A", "G", 4.0, OLD)]
    got = sorted(r.snp for r in latest_fits(fits(spark, rows)).collect())
    assert got == ["a", "d"]
    again = sorted(r.snp for r in latest_fits(fits(spark, rows[::-1] + rows)).collect())
    assert again == ["a", "a", "d", "d"]


def test_pending_fits(spark):
    manifest = spark.createDataFrame([("A",), ("B",)], "filename string")
    done = fits(spark, [("A", "1", "x", 1, "A", "G", 1.0, NEW), ("Z", "3", "x", 1, "A", "G", 1.0, NEW)])
    got = sorted((r.study, r.chrom) for r in pending_fits(manifest, done, ["1", "2"]).collect())
    assert got == [("A", "2"), ("B", "1"), ("B", "2")]
    assert pending_fits(manifest, done, ["1", "2"], force=True).count() == 4


def test_ordered_rank_with_a_heavy_group(spark):
    rows = [("big", i % 97, f"s{i:05d}") for i in range(3000)] + [("small", i, f"t{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "g string, pos int, id string")
    got = ordered_rank(df, [F.col("pos").asc(), F.col("id").asc()], ["g"], num_partitions=6).collect()
    expected = {}
    for g in ("big", "small"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert {(r.g, r.id): r.rank for r in got} == expected


def test_merge_chromosome_weights_order(spark):
    rows = [("S", c, f"v{c}", p, "A", "G", 0.1, NEW) for c, p in (("10", 1), ("2", 9), ("2", 3), ("X", 1))]
    got = merge_chromosome_weights(fits(spark, rows), ["2", "10"]).orderBy("row_order").collect()
    assert [(r.chrom, r.pos, r.row_order) for r in got] == [("2", 3, 1), ("2", 9, 2), ("10", 1, 3)]


def test_stream_of_landed_fits(spark, out_dir):
    from genoflux.streaming.weight_stream import fold_landed_fits
    landing, table, ckpt = out_dir + "/landing", out_dir + "/weights", out_dir + "/ckpt"
    fits(spark, [("S", "1", "old", 1, "A", "G", 1.0, OLD), ("S", "2", "two", 2, "A", "G", 2.0, OLD)]) \
        .write.mode("append").parquet(landing)
    got = fold_landed_fits(spark, landing, table, ckpt)
    assert sorted(r.snp for r in got.collect()) == ["old", "two"]
    # a newer fit of chrom 1 and a replay of the old one arrive later, in either order
    fits(spark, [("S", "1", "new", 1, "A", "G", 3.0, NEW)]).write.mode("append").parquet(landing)
    fits(spark, [("S", "1", "old", 1, "A", "G", 1.0, OLD)]).write.mode("append").parquet(landing)
    got = fold_landed_fits(spark, landing, table, ckpt)
    assert sorted(r.snp for r in got.collect()) == ["new", "two"]
    # nothing new landed: the table stays as it is
    assert sorted(r.snp for r in fold_landed_fits(spark, landing, table, ckpt).collect()) == ["new", "two"]


def test_ordered_rank_matches_a_local_sort_for_random_tables(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-5, 5),
                                       st.integers(0, 10_000)), min_size=1, max_size=60, unique_by=lambda r: r[2])

    @settings(max_examples=8, deadline=None)
    @given(rows=rows_strategy, parts=st.integers(1, 7))
    def check(rows, parts):
        df = spark.createDataFrame(rows, "g string, k int, id int")
        got = ordered_rank(df, [F.col("k").asc(), F.col("id").asc()], ["g"], num_partitions=parts).collect()
        want = {}
        for g in {r[0] for r in rows}:
            ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
            want.update({r[2]: i + 1 for i, r in enumerate(ordered)})
        assert {r.id: r.rank for r in got} == want

    check()


def test_a_newer_fit_of_another_writer_is_seen(spark, out_dir):
    rows = [("S", "1", f"chr1_{i}_A_G", i, "A", "G", 1.0, dt.datetime(2026, 3, i)) for i in (1, 2)]
    schema = "study string, chrom string, snp string, pos bigint, a1 string, a2 string, weight double, fitted_at timestamp"
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{out_dir}/fits")
        assert [r.pos for r in latest_fits(spark.read.parquet(f"{out_dir}/fits")).collect()] == [i + 1]
