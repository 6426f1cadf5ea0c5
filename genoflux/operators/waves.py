"""Add a newly genotyped wave of samples to a cohort.

The new samples follow the cohort's, so their codes move by a fixed number of places and fall into
two neighbouring blocks of the merged cohort. All pieces of a (variant, block) meet in one small
group, where the codes are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoflux.session import cut_lineage
from genoflux.sources.genotypes import SAMPLES_PER_BLOCK, sample_blocks
from genoflux.sources.panel import parse_panel_ids

MISSING = 1
PLACES = np.arange(SAMPLES_PER_BLOCK)


def _other_strand(allele: str):
    return F.translate(allele, "ACGT", "TGCA")


def matched_variants(cohort_variants: DataFrame, wave_variants: DataFrame) -> DataFrame:
    """The wave's variant that each cohort variant takes: (variant_id, wave_id, swap).

    At its position a cohort variant takes the one with its id, else one with the same two alleles,
    else one with the same two on the other strand; of several, the smallest id. ``swap`` tells that
    the wave's codes count the other allele.
    """
    ours = parse_panel_ids(cohort_variants).join(cohort_variants.select("variant_id", "a1"), "variant_id")
    theirs = parse_panel_ids(wave_variants).join(wave_variants.select("variant_id", F.col("a1").alias("_a1")), "variant_id").select(
        F.col("variant_id").alias("wave_id"), "chrom", "pos", F.col("ref").alias("_ref"), F.col("alt").alias("_alt"), "_a1")
    pair = F.array_sort(F.array("ref", "alt"))
    step = (F.when(F.col("variant_id") == F.col("wave_id"), 0)
            .when(pair == F.array_sort(F.array("_ref", "_alt")), 1)
            .when(pair == F.array_sort(F.array(_other_strand("_ref"), _other_strand("_alt"))), 2))
    counted = F.when(F.col("_step") == 2, _other_strand("_a1")).otherwise(F.col("_a1"))
    found = ours.join(theirs, ["chrom", "pos"]).withColumn("_step", step).where("_step is not null")
    best = found.groupBy("variant_id").agg(F.min(F.struct("_step", "wave_id", (counted != F.col("a1")).alias("swap"))).alias("b"))
    return best.select("variant_id", "b.wave_id", "b.swap")


def _merge_codes(first_new: int):
    """Puts the pieces of each row together; the wave's samples begin at index ``first_new``."""
    swapped = np.array([3, 1, 2, 0], np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, sizes = batch.column("sample_block").to_numpy(), batch.column("n_samples").to_numpy()
            merged = np.full((batch.num_rows, SAMPLES_PER_BLOCK), MISSING, np.uint8)
            pieces = batch.column("pieces")
            row = np.repeat(np.arange(batch.num_rows), pieces.value_lengths().to_numpy())
            shift, swap, codes = (pieces.flatten().field(i) for i in range(3))
            packed = b"".join(c[:SAMPLES_PER_BLOCK // 4].ljust(SAMPLES_PER_BLOCK // 4, b"\0") for c in codes.to_pylist())
            single = (np.frombuffer(packed, np.uint8).reshape(len(row), -1, 1) >> np.arange(0, 8, 2, dtype=np.uint8) & 3).reshape(len(row), SAMPLES_PER_BLOCK)
            single = np.where(swap.to_numpy(zero_copy_only=False)[:, None], swapped[single], single)
            shift = shift.fill_null(SAMPLES_PER_BLOCK).to_numpy()
            for places in np.unique(shift):
                at = np.flatnonzero(shift == places)
                # The cohort's pieces don't move (and are marked by a shift beyond the block).
                own = places == SAMPLES_PER_BLOCK
                target = PLACES if own else PLACES + places
                inside = (target >= 0) & (target < SAMPLES_PER_BLOCK)
                new = blocks[row[at]][:, None] * SAMPLES_PER_BLOCK + target[inside] >= first_new
                now = merged[row[at][:, None], target[inside]]
                merged[row[at][:, None], target[inside]] = np.where(new != own, single[at][:, inside], now)
            real = PLACES < sizes[:, None]
            lengths = -(-sizes // 4)
            for i, offsets in enumerate(batch.column("offsets").to_pylist()):
                if offsets is not None:
                    real[i] = np.isin(PLACES, offsets)
                    lengths[i] = offsets[-1] // 4 + 1
            fours = np.where(real, merged, 0).reshape(batch.num_rows, -1, 4)
            out = (fours << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=2, dtype=np.uint8)
            yield pa.RecordBatch.from_arrays([batch.column("variant_id"), batch.column("sample_block"),
                                              pa.array([r[:n].tobytes() for r, n in zip(out, lengths)], pa.binary())], ["variant_id", "sample_block", "codes"])

    return run


def merge_waves(cohort: tuple[DataFrame, DataFrame, DataFrame], wave: tuple[DataFrame, DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One cohort from two, each given as (genotypes, variants, samples) and returned so.

    The cohort's samples keep their index and the wave's follow in order. Variants only the wave has
    are added. A sample without data for a variant has a missing call. Fails if a sample is in both.
    """
    (genotypes, variants, samples), (new_genotypes, new_variants, new_samples) = cohort, wave
    both = [r[0] for r in samples.join(new_samples, "sample_id", "left_semi").select("sample_id").limit(5).collect()]
    if both:
        raise ValueError(f"samples are in the cohort and in the new wave: {', '.join(both)}")
    last = samples.agg(F.max("sample_index")).first()[0]
    first_new = 0 if last is None else last + 1

    def like(df: DataFrame, model: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in model.schema.fields])

    matched = cut_lineage(matched_variants(variants, new_variants))
    added = new_variants.dropDuplicates(["variant_id"]).join(matched.select(F.col("wave_id").alias("variant_id")), "variant_id", "left_anti")
    all_variants = cut_lineage(variants.unionByName(like(added, variants)))
    all_samples = cut_lineage(samples.unionByName(like(new_samples.withColumn("sample_index", F.col("sample_index") + first_new), samples)))

    taken = matched.unionByName(added.select("variant_id", F.col("variant_id").alias("wave_id"), F.lit(False).alias("swap")))
    own = genotypes.select("variant_id", "sample_block", F.struct(F.lit(None).cast("int").alias("shift"), F.lit(False).alias("swap"), "codes").alias("piece"))
    step, places = first_new // SAMPLES_PER_BLOCK, first_new % SAMPLES_PER_BLOCK
    shifts = [(step, places)] + [(step + 1, places - SAMPLES_PER_BLOCK)] * (places > 0)
    moved = new_genotypes.withColumnRenamed("variant_id", "wave_id").join(taken, "wave_id").select("variant_id", "swap", "codes", "sample_block", F.explode(
        F.array(*[F.struct(F.lit(b).alias("block"), F.lit(s).alias("shift")) for b, s in shifts])).alias("to")).select(
        "variant_id", (F.col("sample_block") + F.col("to.block")).cast("int").alias("sample_block"), F.struct("to.shift", "swap", "codes").alias("piece"))
    # Every variant has a row in every block, with or without data.
    blocks = sample_blocks(all_samples)
    last_block = (all_samples.agg(F.max("sample_index")).first()[0] or 0) // SAMPLES_PER_BLOCK
    grid = all_variants.select("variant_id", F.explode(F.sequence(F.lit(0), F.lit(last_block).cast("int"))).alias("sample_block"), F.lit(None).alias("piece"))
    rows = own.unionByName(moved).unionByName(grid).groupBy("variant_id", "sample_block").agg(F.collect_list("piece").alias("pieces"))
    merged = rows.join(blocks, "sample_block").select("variant_id", "sample_block", "n_samples", "offsets", "pieces").mapInArrow(
        _merge_codes(first_new), "variant_id string, sample_block int, codes binary")
    return merged, all_variants, all_samples
