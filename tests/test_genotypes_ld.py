"""Genotype decoding, frequencies and LD on a cohort spanning several sample blocks,
checked against NumPy on the same made-up genotypes."""

from __future__ import annotations

import numpy as np
import pytest

from genoflux.operators import ld
from genoflux.operators.ld import allele_frequencies, build_ld_panel, ld_correlations
from genoflux.sources.genotypes import decode_genotypes
from genotype_tables import genotype_frame, samples_frame

N_SAMPLES = 2500  # three sample blocks, the last one partial


@pytest.fixture(scope="module")
def cohort(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 3, N_SAMPLES)
    g = {
        "chr1_100_A_G": base,
        "chr1_200_C_T": np.where(rng.random(N_SAMPLES) < 0.8, base, rng.integers(0, 3, N_SAMPLES)),
        "chr1_300_G_A": rng.integers(0, 3, N_SAMPLES),
        "chr1_400_T_C": np.full(N_SAMPLES, 1),  # monomorphic
        "chr2_100_A_C": rng.integers(0, 3, N_SAMPLES),
    }
    for v in g:  # about 1% missing calls
        g[v] = np.where(rng.random(N_SAMPLES) < 0.01, -1, g[v])
    # a1 is the id's alt for the first variant of each pair, the ref for the others
    variants = [("chr1_100_A_G", "1", 0.0, 100, "G", "A"), ("chr1_200_C_T", "1", 0.0, 200, "C", "T"),
                ("chr1_300_G_A", "1", 0.0, 300, "A", "G"), ("chr1_400_T_C", "1", 0.0, 400, "T", "C"),
                ("chr2_100_A_C", "2", 0.0, 100, "A", "C")]
    cv = spark.createDataFrame(variants, "variant_id string, chrom string, cm double, pos bigint, a1 string, a2 string")
    blocks = spark.createDataFrame([("chr1", 0, 1000), ("chr2", 0, 1000), ("chr3", 0, 10)],
                                   "chrom string, start bigint, end bigint")
    alt = {}
    for v, _, _, _, a1, _ in variants:
        copies = g[v].astype(float)
        copies[g[v] < 0] = np.nan
        alt[v] = copies if a1 == v.split("_")[3] else 2 - copies
    return {"gp": genotype_frame(spark, g), "cv": cv, "samples": samples_frame(spark, N_SAMPLES),
            "blocks": blocks, "a1": g, "alt": alt}


def test_decode_matches_packing(cohort):
    rows = decode_genotypes(cohort["gp"], cohort["cv"], cohort["samples"]).collect()
    assert len(rows) == 5 * N_SAMPLES
    for r in rows:
        want = cohort["alt"][r.variant_id][int(r.sample_id[1:])]
        assert (r.dosage is None and np.isnan(want)) or r.dosage == want


def test_allele_frequencies(cohort):
    got = {r.variant_id: r for r in allele_frequencies(cohort["gp"], cohort["cv"], cohort["samples"]).collect()}
    for v, g in cohort["a1"].items():
        called = g[g >= 0]
        assert got[v].n_called == len(called)
        assert got[v].a1_freq == pytest.approx(called.mean() / 2)


def pairwise_r(x, y):
    ok = ~np.isnan(x) & ~np.isnan(y)
    if ok.sum() < 2 or x[ok].std() == 0 or y[ok].std() == 0:
        return ok.sum(), None
    return ok.sum(), float(np.corrcoef(x[ok], y[ok])[0, 1])


@pytest.mark.parametrize("blocks_per_part", [128, 1])
def test_ld_correlations_pairwise_complete(cohort, monkeypatch, blocks_per_part):
    monkeypatch.setattr(ld, "SAMPLE_BLOCKS_PER_PART", blocks_per_part)
    got = ld_correlations(cohort["gp"], cohort["cv"], cohort["samples"], cohort["blocks"]).collect()
    assert len(got) == 6  # four variants on chr1 give six pairs; chr2 has one variant
    for r in got:
        n, want = pairwise_r(cohort["alt"][r.variant_a], cohort["alt"][r.variant_b])
        assert r.variant_a < r.variant_b and r.n_samples == n
        assert (r.r is None and want is None) or r.r == pytest.approx(want, abs=1e-12)


def test_ld_panel_matrices(cohort):
    panel = {(r.chrom, r.blk): r for r in
             build_ld_panel(cohort["gp"], cohort["cv"], cohort["samples"], cohort["blocks"]).collect()}
    assert panel[("3", 1)].n_snps == 0 and panel[("3", 1)].snps == []
    chr1 = panel[("1", 1)]
    assert chr1.snps == ["chr1_100_A_G", "chr1_200_C_T", "chr1_300_G_A", "chr1_400_T_C"]
    r = np.array(chr1.ld)
    assert np.allclose(r[:3, :3], r[:3, :3].T) and np.allclose(np.diag(r)[:3], 1.0)
    assert np.isnan(r[3]).all()  # the monomorphic variant has no defined correlation
    _, r01 = pairwise_r(cohort["alt"]["chr1_100_A_G"], cohort["alt"]["chr1_200_C_T"])
    assert r[0, 1] == pytest.approx(r01, abs=1e-12)


def test_a_byte_is_read_before_its_samples_become_rows(spark):
    variants = spark.createDataFrame([("chr1_100_A_G", "G", "A")], "variant_id string, a1 string, a2 string")
    found = decode_genotypes(genotype_frame(spark, {"chr1_100_A_G": np.array([0, 1, 2, -1, 2])}), variants, samples_frame(spark, 5))
    assert [r.dosage for r in found.orderBy("sample_id").collect()] == [0.0, 1.0, 2.0, None, 2.0]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    steps = ["rows" if "Generate explode" in line else "byte" for line in plan.splitlines() if "Generate explode" in line or "conv(" in line]
    assert steps == ["rows", "byte", "rows"]  # the last step comes first
