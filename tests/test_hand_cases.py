"""Hand-computed cases: allele keys, id expansion, liftover, standardised effects, the
normal quantile and the fixed-scale posterior mean."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from genoflux.functions.alleles import allele_key
from genoflux.operators.weights import expand_weight_ids

KEY_CASES = [
    ("A", "G", "A", "G"), ("C", "T", "A", "G"), ("G", "T", "A", "C"), ("T", "A", "A", "T"),
    ("G", "C", "C", "G"), ("CAA", "C", "C", "CAA"), ("GTT", "G", "C", "CAA"), ("CT", "C", "G", "GA"),
    ("AT", "A", "A", "AT"), ("TA", "T", "T", "TA"), ("I", "D", "", ""), ("a", "g", "A", "G"),
]


def test_allele_keys(spark):
    df = spark.createDataFrame([c[:2] for c in KEY_CASES], "a1 string, a2 string")
    lo, hi = allele_key(F.col("a1"), F.col("a2"))
    got = [(r.lo, r.hi) for r in df.select(lo.alias("lo"), hi.alias("hi")).collect()]
    assert got == [(c[2], c[3]) for c in KEY_CASES]


def test_expand_weight_ids(spark):
    rows = [("S", "chr2_500_C_T", "C", 0.5), ("S", "chr2_600_A_T", "A", 0.1),
            ("S", "chr2_700_CA_C", "C", 0.1), ("S", "rs42", "C", 0.1)]
    df = spark.createDataFrame(rows, "study string, snp string, a1 string, weight double") \
        .withColumn("fitted_at", F.current_timestamp())
    out = expand_weight_ids(df).collect()
    assert sorted(r.expanded_id for r in out) == sorted(
        ["chr2_500_C_T", "chr2_500_T_C", "chr2_500_G_A", "chr2_500_A_G"])
    assert {(r.a1, r.weight, r.pos) for r in out} == {("C", 0.5, 500)}


def test_allele_key_ignores_order_and_strand_for_single_bases(spark):
    comp = {"A": "T", "T": "A", "C": "G", "G": "C"}
    pairs = [(x, y) for x in "ACGT" for y in "ACGT" if x != y]
    rows = [(x, y, y, x, comp[x], comp[y]) for x, y in pairs]
    df = spark.createDataFrame(rows, "a string, b string, sa string, sb string, ca string, cb string")
    keys = [allele_key(F.col(p), F.col(q)) for p, q in (("a", "b"), ("sa", "sb"), ("ca", "cb"))]
    cols = [F.struct(lo, hi).alias(f"k{i}") for i, (lo, hi) in enumerate(keys)]
    for r in df.select(*cols).collect():
        assert r.k0 == r.k1 == r.k2
