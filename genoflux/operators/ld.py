"""Linkage-disequilibrium panel from the cohort's packed genotypes.

Variants are assigned to LD blocks by a binned interval join. A task gets the packed genotypes
of one LD block for a part of the samples, decodes one sample block at a time into a small dosage
matrix and sums pairwise-complete moment matrices. Where a cohort has several parts, their sums
are added per LD block. Memory is thus bounded by the squared number of variants in a block and
the samples of a part, whatever the cohort size. Blocks are bounded by the genome's recombination
structure, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoflux.functions.alleles import is_single_base
from genoflux.functions.ids import strip_chr, with_chr
from genoflux.operators.common import interval_bins
from genoflux.sources.genotypes import SAMPLES_PER_BLOCK, real_offsets, unpack_codes, variant_orientation, with_sample_offsets
from genoflux.sources.panel import parse_panel_ids

# Width of the genome bins used to find a variant's block.
BLOCK_BIN_WIDTH = 1 << 20
# Sample blocks (of 1024 samples) whose genotypes one task holds for an LD block.
SAMPLE_BLOCKS_PER_PART = 128


def distinct_blocks(ld_blocks: DataFrame) -> DataFrame:
    """LD blocks with repeated (chrom, start) rows removed."""
    return ld_blocks.dropDuplicates(["chrom", "start"]).select("chrom", "start", "end")


def assign_ld_blocks(cohort_variants: DataFrame, ld_blocks: DataFrame) -> DataFrame:
    """Single-base panel variants with the block that contains them (start <= pos < end).

    Block chromosomes are 'chr' + the variant's chromosome. Variants in no block and
    indels give no row. Columns: variant_id, chrom (the block's), start, end.
    """
    panel = parse_panel_ids(cohort_variants).filter(is_single_base(F.col("ref")) & is_single_base(F.col("alt")))
    probe = panel.select("variant_id", with_chr(F.col("chrom")).alias("_bchrom"), F.col("pos").alias("_pos"),
                         F.floor(F.col("pos") / BLOCK_BIN_WIDTH).alias("_bin"))
    blocks = distinct_blocks(ld_blocks).select(
        "chrom", "start", "end",
        F.explode(interval_bins(F.col("start"), F.col("end"), BLOCK_BIN_WIDTH)).alias("_bin"))
    cond = ((probe["_bchrom"] == blocks["chrom"]) & (probe["_bin"] == blocks["_bin"])
            & (blocks["start"] <= probe["_pos"]) & (probe["_pos"] < blocks["end"]))
    joined = probe.join(blocks, cond)
    # Overlapping blocks would give a variant two rows; keep the one that starts last.
    last = Window.partitionBy("variant_id").orderBy(F.col("start").desc(), F.col("end").desc())
    return (joined.select("variant_id", "chrom", "start", "end", "_pos")
            .withColumn("_n", F.row_number().over(last)).filter("_n = 1")
            .select("variant_id", "chrom", "start", "end"))


def index_ld_blocks(ld_blocks: DataFrame, assigned: DataFrame) -> DataFrame:
    """Blocks numbered from 1 within each chromosome by start, with their variant counts.

    Empty blocks keep their number with n_snps 0. Columns: chrom (without 'chr'), blk, start,
    end, n_snps. The block table is genome-sized, so the per-chromosome window is small.
    """
    counts = assigned.groupBy("chrom", "start").agg(F.count(F.lit(1)).alias("n_snps"))
    blocks = distinct_blocks(ld_blocks).join(counts, ["chrom", "start"], "left")
    number = F.row_number().over(Window.partitionBy("chrom").orderBy("start", "end"))
    return blocks.select(
        strip_chr(F.col("chrom")).alias("chrom"), number.cast("int").alias("blk"), "start", "end",
        F.coalesce(F.col("n_snps"), F.lit(0)).cast("bigint").alias("n_snps"))


def _a1_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per genotype row: number of called real samples and their a1 copies."""
    out_called, out_sum = np.zeros(len(pdf), np.int64), np.zeros(len(pdf), np.int64)
    for _, idx in pdf.groupby("sample_block").indices.items():
        offsets = real_offsets(pdf.iloc[idx])
        g = unpack_codes(pdf["codes"].iloc[idx].tolist(), int(offsets.max()) + 1)[:, offsets]
        called = g >= 0
        out_called[idx] = called.sum(axis=1)
        out_sum[idx] = np.where(called, g, 0).sum(axis=1)
    return pd.DataFrame({"variant_id": pdf["variant_id"].to_numpy(), "n_called": out_called, "a1_sum": out_sum})


def allele_frequencies(genotype_packed: DataFrame, cohort_variants: DataFrame,
                       cohort_samples: DataFrame) -> DataFrame:
    """SNP info: per cohort variant its .bim alleles and the frequency of a1 among called samples.

    One genotype pass in an Arrow UDF gives per-row counts, summed per variant with a
    partial aggregate. Columns: chrom, variant_id, pos, a1, a2, a1_freq (null when no call),
    n_called.
    """
    rows = with_sample_offsets(genotype_packed, cohort_samples).select("variant_id", "sample_block", "codes", "n_samples", "offsets")

    def count_batches(batches):
        for pdf in batches:
            yield _a1_counts(pdf)

    counts = rows.mapInPandas(count_batches, "variant_id string, n_called long, a1_sum long") \
        .groupBy("variant_id").agg(F.sum("n_called").alias("n_called"), F.sum("a1_sum").alias("a1_sum"))
    joined = cohort_variants.select("chrom", "variant_id", "pos", "a1", "a2").join(counts, "variant_id", "left")
    n_called = F.coalesce(F.col("n_called"), F.lit(0)).cast("bigint")
    return joined.select("chrom", "variant_id", "pos", "a1", "a2",
                         F.try_divide(F.col("a1_sum").cast("double"), n_called * 2.0).alias("a1_freq"),
                         n_called.alias("n_called"))


def part_moments(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    """Variant ids (by pos, then id) and the moments of their alt dosages over some samples.

    The four square matrices hold, over samples called for both variants, their number and the
    sums of x, x squared and x times y.
    """
    variants = (pdf[["variant_id", "pos"]].drop_duplicates("variant_id")
                .sort_values(["pos", "variant_id"], kind="mergesort"))
    ids = variants["variant_id"].tolist()
    where = {v: i for i, v in enumerate(ids)}
    m = len(ids)
    moments = np.zeros((4, m, m))
    for _, idx in pdf.groupby("sample_block").indices.items():
        part = pdf.iloc[idx]
        offsets = real_offsets(part)
        g = unpack_codes(part["codes"].tolist(), int(offsets.max()) + 1)[:, offsets].astype(np.float64)
        called = g >= 0
        alt = np.where(part["a1_is_alt"].to_numpy()[:, None], g, 2.0 - g)
        x = np.zeros((m, len(offsets)))
        mask = np.zeros((m, len(offsets)))
        rows = np.array([where[v] for v in part["variant_id"]], dtype=np.int64)
        x[rows] = np.where(called, alt, 0.0)
        mask[rows] = called
        moments += mask @ mask.T, x @ mask.T, (x * x) @ mask.T, x @ x.T
    return ids, moments


def correlations(moments: np.ndarray) -> np.ndarray:
    """Pearson r from moment matrices; NaN where either variant has no variance."""
    n, sx, sxx, sxy = moments
    with np.errstate(divide="ignore", invalid="ignore"):
        var_a = n * sxx - sx * sx
        var_b = var_a.T
        r = (n * sxy - sx * sx.T) / np.sqrt(var_a * var_b)
        r[(var_a <= 0) | (var_b <= 0)] = np.nan
    return np.clip(r, -1.0, 1.0)


def _block_rows(genotype_packed: DataFrame, cohort_variants: DataFrame, cohort_samples: DataFrame,
                assigned: DataFrame) -> DataFrame:
    """Genotype rows of assigned variants with block, position, orientation and sample offsets."""
    panel = parse_panel_ids(cohort_variants).select("variant_id", "pos")
    variants = assigned.join(panel, "variant_id").join(variant_orientation(cohort_variants), "variant_id")
    # One narrow row per panel variant: shipped to the genotype scan when it is small
    # enough, so the packed rows shuffle only once, to their block's group.
    rows = with_sample_offsets(genotype_packed, cohort_samples).join(variants, "variant_id")
    return rows.select(F.col("chrom").alias("block_chrom"), F.col("start").alias("block_start"),
                       "variant_id", "pos", "a1_is_alt", "sample_block", "codes", "n_samples", "offsets")


PAIR_SCHEMA = "block_chrom string, block_start long, variant_a string, variant_b string, n_samples long, r double"
MATRIX_SCHEMA = "block_chrom string, block_start long, snps array<string>, ld array<array<double>>"
PART_SCHEMA = "block_chrom string, block_start long, ids array<string>, positions array<long>, moments binary"


def _pairs(chrom: str, start: int, ids: list[str], moments: np.ndarray) -> pd.DataFrame:
    i, j = np.triu_indices(len(ids), k=1)
    a = np.array(ids, dtype=object)
    k = len(i)
    return pd.DataFrame({
        "block_chrom": pd.Series([chrom] * k, dtype=object), "block_start": pd.Series([start] * k, dtype=np.int64),
        "variant_a": pd.Series(np.where(a[i] < a[j], a[i], a[j]), dtype=object),
        "variant_b": pd.Series(np.where(a[i] < a[j], a[j], a[i]), dtype=object),
        "n_samples": pd.Series(moments[0][i, j], dtype=np.int64), "r": pd.Series(correlations(moments)[i, j], dtype=np.float64)})


def _matrix(chrom: str, start: int, ids: list[str], moments: np.ndarray) -> pd.DataFrame:
    r = correlations(moments)
    np.fill_diagonal(r, np.where(np.isnan(np.diag(r)), np.nan, 1.0))
    return pd.DataFrame({"block_chrom": [chrom], "block_start": [start], "snps": [ids], "ld": [[list(row) for row in r]]})


def _per_block(rows: DataFrame, cohort_samples: DataFrame, finish: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """``finish`` of every LD block's moments over all samples."""
    def whole(pdf: pd.DataFrame) -> pd.DataFrame:
        return finish(pdf["block_chrom"].iloc[0], int(pdf["block_start"].iloc[0]), *part_moments(pdf))

    last = cohort_samples.agg(F.max("sample_index")).first()[0] or 0
    if last < SAMPLE_BLOCKS_PER_PART * SAMPLES_PER_BLOCK:
        return rows.groupBy("block_chrom", "block_start").applyInPandas(whole, schema)

    def part(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, moments = part_moments(pdf)
        positions = dict(zip(pdf["variant_id"], pdf["pos"].tolist()))
        return pd.DataFrame({"block_chrom": [pdf["block_chrom"].iloc[0]], "block_start": [int(pdf["block_start"].iloc[0])],
                             "ids": [ids], "positions": [[positions[v] for v in ids]], "moments": [moments.astype(np.int32).tobytes()]})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        order = sorted({(p, v) for ids, positions in zip(pdf["ids"], pdf["positions"]) for p, v in zip(positions, ids)})
        where = {v: i for i, (_, v) in enumerate(order)}
        total = np.zeros((4, len(order), len(order)))
        for ids, moments in zip(pdf["ids"], pdf["moments"]):
            at = np.array([where[v] for v in ids])
            total[:, at[:, None], at] += np.frombuffer(moments, np.int32).reshape(4, len(ids), len(ids))
        return finish(pdf["block_chrom"].iloc[0], int(pdf["block_start"].iloc[0]), [v for _, v in order], total)

    parts = rows.withColumn("_part", F.floor(F.col("sample_block") / SAMPLE_BLOCKS_PER_PART)) \
        .groupBy("block_chrom", "block_start", "_part").applyInPandas(part, PART_SCHEMA)
    return parts.groupBy("block_chrom", "block_start").applyInPandas(add, schema)


def ld_correlations(genotype_packed: DataFrame, cohort_variants: DataFrame, cohort_samples: DataFrame,
                    ld_blocks: DataFrame) -> DataFrame:
    """Pearson r of alt dosages for every unordered pair of variants sharing a block.

    Columns: chrom and block_start of the block (as stored in the block table, like
    ``assign_ld_blocks``), variant_a < variant_b, n_samples (both called), r (null for zero
    variance or fewer than two samples).
    """
    assigned = assign_ld_blocks(cohort_variants, ld_blocks)
    rows = _block_rows(genotype_packed, cohort_variants, cohort_samples, assigned)
    pairs = _per_block(rows, cohort_samples, _pairs, PAIR_SCHEMA)
    r = F.when(~F.isnan("r") & (F.col("n_samples") >= 2), F.col("r"))
    return pairs.select(F.col("block_chrom").alias("chrom"), "block_start",
                        "variant_a", "variant_b", "n_samples", r.alias("r"))


def ld_matrices(genotype_packed: DataFrame, cohort_variants: DataFrame, cohort_samples: DataFrame,
                assigned: DataFrame) -> DataFrame:
    """One row per non-empty block: block_chrom, block_start, snps and the square r matrix."""
    rows = _block_rows(genotype_packed, cohort_variants, cohort_samples, assigned)
    return _per_block(rows, cohort_samples, _matrix, MATRIX_SCHEMA)


def build_ld_panel(genotype_packed: DataFrame, cohort_variants: DataFrame, cohort_samples: DataFrame,
                   ld_blocks: DataFrame) -> DataFrame:
    """The cohort LD panel: one row per LD block (empty ones too) with its ordered variants
    and their signed correlation matrix (unit diagonal, NaN for zero variance).

    Columns: chrom, blk, n_snps, snps, ld.
    """
    assigned = assign_ld_blocks(cohort_variants, ld_blocks)
    index = index_ld_blocks(ld_blocks, assigned).select(
        "chrom", "blk", "start", F.col("start").alias("block_start"))
    mats = ld_matrices(genotype_packed, cohort_variants, cohort_samples, assigned).select(
        strip_chr(F.col("block_chrom")).alias("chrom"), "block_start", "snps", "ld")
    joined = index.join(mats, ["chrom", "block_start"], "left")
    snps = F.coalesce(F.col("snps"), F.array().cast("array<string>"))
    # Arrow turns NaN inside lists into nulls; undefined correlations are NaN again here.
    as_nan = F.transform(F.col("ld"), lambda row: F.transform(row, lambda x: F.coalesce(x, F.lit(float("nan")))))
    ld = F.coalesce(as_nan, F.array().cast("array<array<double>>"))
    return joined.select("chrom", "blk", F.size(snps).alias("n_snps"), snps.alias("snps"), ld.alias("ld"))
