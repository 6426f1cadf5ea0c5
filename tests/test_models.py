"""Model jobs without reference SQL, checked against brute-force NumPy versions built from
the outputs of simpler jobs, and laws of the standardised effects."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from genoflux.plans import models


def test_native_weights_cover_aligned_variants(spark, sf001):
    weights = models.trial_weight_fit(spark, sf001)
    rows = weights.collect()
    assert rows and all(np.isfinite(r.weight) for r in rows)
    assert weights.select("study", "snp").distinct().count() == len(rows)
    aligned = {(r.pheno, r.variant_id) for r in models.align_native_to_panel(spark, sf001).collect()}
    assert {(r.study, r.snp) for r in rows} <= aligned


def test_swapping_a_variants_alleles_only_negates_its_weight(spark, sf001, out_dir):
    for name in os.listdir(sf001):
        if name.split(".")[0] not in ("cohort_variants", "genotype_packed"):
            os.symlink(f"{sf001}/{name}", f"{out_dir}/{name}")
    variants = spark.read.parquet(f"{sf001}/cohort_variants.parquet")
    std = models.native_standardized(models.Tables(spark, sf001)).select(F.col("pheno").alias("study"), "variant_id", "std_effect", "n")
    study, swapped = std.groupBy("study").agg(F.min("variant_id")).orderBy("study").first()
    std = std.filter(F.col("study") == study)
    this = F.col("variant_id") == swapped
    variants.withColumns({"a1": F.when(this, F.col("a2")).otherwise(F.col("a1")), "a2": F.when(this, F.col("a1")).otherwise(F.col("a2"))}) \
        .write.parquet(f"{out_dir}/cohort_variants.parquet")
    # Codes 0 and 3 (two and no copies of a1) change places, also in the padding.
    recode = bytes(sum((c if c in (1, 2) else 3 - c) << 2 * k for k in range(4) for c in [b >> 2 * k & 3]) for b in range(256))
    turn = F.udf(lambda codes: bytes(codes).translate(recode), "binary")
    spark.read.parquet(f"{sf001}/genotype_packed.parquet").withColumn("codes", F.when(this, turn("codes")).otherwise(F.col("codes"))) \
        .write.parquet(f"{out_dir}/genotype_packed.parquet")
    settings = models.SamplerSettings(n_iter=20, n_burnin=5)
    before = {r.snp: r.weight for r in models.fit_weights(spark, sf001, std, settings).collect()}
    turned = std.withColumn("std_effect", F.when(this, -F.col("std_effect")).otherwise(F.col("std_effect")))
    after = {r.snp: r.weight for r in models.fit_weights(spark, out_dir, turned, settings).collect()}
    assert before.keys() == after.keys() and swapped in before
    for snp, weight in before.items():
        assert after[snp] == pytest.approx(-weight if snp == swapped else weight, rel=1e-9, abs=1e-15)


def test_resumed_fits_cover_every_chromosome_and_keep_what_is_stored(spark, sf001, out_dir):
    settings, table = models.SamplerSettings(n_iter=4, n_burnin=1), f"{out_dir}/weights"
    first = models.fit_published_weights(spark, sf001, settings, weights_table=table, chroms=["1", "2"]).collect()
    assert {r.chrom for r in first} <= {"1", "2"} and any(r.rsid for r in first)
    whole = models.fit_published_weights(spark, sf001, settings, weights_table=table).collect()
    assert set(first) <= set(whole)
    assert {(r.study, r.chrom) for r in whole} == {(r.study, r.chrom) for r in models.fit_published_weights(spark, sf001, settings).collect()}
