"""LD clumping: thin a study's results to variants that are nearly independent.

Variants of different LD blocks are never joined, so each block is clumped on its own. A task
gets a block's correlation matrix once for all studies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoflux.operators.ld import assign_ld_blocks, ld_matrices
from genoflux.sources.panel import parse_panel_ids

CLUMP_SCHEMA = "pheno string, variant_id string, pval double, n_members int, members array<string>"


def clumps_of(ids: np.ndarray, positions: np.ndarray, pvals: np.ndarray, r2: np.ndarray,
              index_p: float, member_p: float, distance: int, least_r2: float) -> list[tuple[int, np.ndarray]]:
    """(index variant, members) of each clump, as places in ``ids``.

    Variants are tried by rising p-value, ties by id. One that is free and reaches ``index_p`` takes
    all free variants that reach ``member_p`` and are near and correlated enough.
    """
    free, clumps = np.ones(len(ids), bool), []
    for i in np.lexsort((ids, pvals)):
        if not free[i] or pvals[i] > index_p:
            continue
        taken = free & (pvals <= member_p) & (np.abs(positions - positions[i]) <= distance) & (r2[i] >= least_r2)
        taken[i] = True
        free &= ~taken
        clumps.append((int(i), np.flatnonzero(taken)))
    return clumps


def clump_effects(effects: DataFrame, genotype_packed: DataFrame, cohort_variants: DataFrame, cohort_samples: DataFrame, ld_blocks: DataFrame,
                  index_p: float = 1.0, member_p: float = 1.0, kb: int = 250, least_r2: float = 0.1) -> DataFrame:
    """Clumps of ``effects`` (pheno, snp, pval), whose snp are cohort variant ids.

    Rows without a p-value from 0 to 1 and variants in no LD block take no part; of repeated rows
    the smallest p-value counts. Undefined correlations count as 0. Columns: pheno, variant_id and
    pval (the index variant's), n_members, members (sorted, the index variant included).
    """
    best = effects.where(F.col("pval").between(0, 1)).groupBy("pheno", F.col("snp").alias("variant_id")).agg(F.min("pval").alias("pval"))
    assigned = assign_ld_blocks(cohort_variants, ld_blocks).join(best.select("variant_id").distinct(), "variant_id", "left_semi")
    placed = best.join(assigned, "variant_id").join(parse_panel_ids(cohort_variants).select("variant_id", "pos"), "variant_id").select(
        F.col("chrom").alias("block_chrom"), F.col("start").alias("block_start"), "pheno", "variant_id", "pos", "pval")

    def clump(rows: pd.DataFrame, matrices: pd.DataFrame) -> pd.DataFrame:
        where, r2 = {}, np.zeros((0, 0))
        if len(matrices):
            where = {v: i for i, v in enumerate(matrices["snps"].iloc[0])}
            r2 = np.nan_to_num(np.array([np.asarray(row, np.float64) for row in matrices["ld"].iloc[0]])) ** 2
        out = []
        for pheno, part in rows.groupby("pheno"):
            ids = part["variant_id"].to_numpy(str)
            at = np.array([where.get(v, -1) for v in ids])
            # A variant without genotypes is correlated with nothing.
            own = r2[np.ix_(at, at)] * ((at >= 0)[:, None] & (at >= 0)) if len(r2) else np.zeros((len(ids), len(ids)))
            pvals = part["pval"].to_numpy()
            for i, members in clumps_of(ids, part["pos"].to_numpy(), pvals, own, index_p, member_p, kb * 1000, least_r2):
                out.append((pheno, ids[i], pvals[i], len(members), sorted(ids[members].tolist())))
        return pd.DataFrame(out, columns=["pheno", "variant_id", "pval", "n_members", "members"])

    matrices = ld_matrices(genotype_packed, cohort_variants, cohort_samples, assigned)
    keys = ["block_chrom", "block_start"]
    return placed.groupBy(*keys).cogroup(matrices.groupBy(*keys)).applyInPandas(clump, CLUMP_SCHEMA)
