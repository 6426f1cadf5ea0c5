"""A merged cohort holds every sample's genotypes as they were."""

from __future__ import annotations

import numpy as np
import pytest

from genoflux.operators.waves import merge_waves
from genoflux.sources.genotypes import unpack_codes
from genotype_tables import genotype_frame, samples_frame

VARIANT = "variant_id string, chrom string, cm double, pos bigint, a1 string, a2 string"


def variants_frame(spark, a1: dict[str, str]):
    rows = []
    for v, counted in a1.items():
        _, pos, ref, alt = v.split("_")
        rows.append((v, "1", 0.0, int(pos), counted, ref if counted == alt else alt))
    return spark.createDataFrame(rows, VARIANT)


def copies(genotypes, n):
    """a1 copies of each variant's samples, -1 for a missing call; checks that there's a row per block."""
    out = {}
    for r in genotypes.collect():
        size = min(1024, n - 1024 * r.sample_block)
        assert len(r.codes) == -(-size // 4) and (r.variant_id, r.sample_block) not in out
        out[r.variant_id, r.sample_block] = unpack_codes([r.codes], size)[0]
    return {v: np.concatenate([out[v, b] for b in range(-(-n // 1024))]) for v in {v for v, _ in out}}


@pytest.mark.parametrize(("n_old", "n_new"), [(5, 6), (1024, 30), (1500, 2100), (1023, 1)])
def test_merged_genotypes(spark, n_old, n_new):
    rng = np.random.default_rng(n_old)
    old_a1 = {"chr1_10_A_G": "G", "chr1_20_A_C": "C", "chr1_30_A_G": "G", "chr1_40_A_G": "G", "chr1_50_A_T": "T"}
    # The same id counting the other allele, swapped alleles, the other strand, no partner, and a new variant.
    new_a1 = {"chr1_10_A_G": "A", "chr1_20_C_A": "C", "chr1_30_C_T": "T", "chr1_40_A_C": "C", "chr1_50_T_A": "A"}
    old = {v: rng.integers(-1, 3, n_old) for v in old_a1 if v != "chr1_50_A_T"}
    new = {v: rng.integers(-1, 3, n_new) for v in new_a1}
    wave_samples = samples_frame(spark, n_new).selectExpr("concat('W', sample_id) as sample_id", "family_id", "sex", "sample_index")
    genotypes, variants, samples = merge_waves((genotype_frame(spark, old), variants_frame(spark, old_a1), samples_frame(spark, n_old)),
                                               (genotype_frame(spark, new), variants_frame(spark, new_a1), wave_samples))

    def swapped(g):
        return np.where(g < 0, -1, 2 - g)

    gone, none = np.full(n_old, -1), np.full(n_new, -1)
    want = {"chr1_10_A_G": (old["chr1_10_A_G"], swapped(new["chr1_10_A_G"])), "chr1_20_A_C": (old["chr1_20_A_C"], new["chr1_20_C_A"]),
            "chr1_30_A_G": (old["chr1_30_A_G"], swapped(new["chr1_30_C_T"])),
            "chr1_40_A_G": (old["chr1_40_A_G"], none), "chr1_50_A_T": (gone, swapped(new["chr1_50_T_A"])), "chr1_40_A_C": (gone, new["chr1_40_A_C"])}
    got = copies(genotypes, n_old + n_new)
    assert got.keys() == want.keys() == {r.variant_id for r in variants.collect()}
    for v, parts in want.items():
        assert (got[v] == np.concatenate(parts)).all(), v
    index = {r.sample_id: r.sample_index for r in samples.collect()}
    assert len(index) == n_old + n_new and index["S00001"] == 1 and index["WS00000"] == n_old


def test_a_sample_in_both_cohorts_fails(spark):
    one = genotype_frame(spark, {"chr1_10_A_G": np.array([0, 1])}), variants_frame(spark, {"chr1_10_A_G": "G"}), samples_frame(spark, 2)
    with pytest.raises(ValueError, match="S00000"):
        merge_waves(one, one)
