"""Packed cohort genotypes.

``genotype_packed`` holds one row per (variant, block of 1024 samples) with two bits per
sample, four samples per byte, low bits first. Codes 0, 2 and 3 are two, one and zero copies
of the variant's ``.bim`` a1 allele; 1 is a missing call. Padding bits of the last byte are
0, which would read as two copies, so every decoder keeps only the offsets of real cohort
samples.

Two decoders serve different jobs:

* ``decode_genotypes`` expands to one row per (variant, sample) with JVM expressions; it is
  the plain form for checks and small extracts.
* ``unpack_codes`` decodes a batch of rows into a NumPy matrix inside Arrow UDFs; the
  scoring and LD jobs use it so that samples x variants never exists as rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoflux.functions.ids import parse_cohort_id

SAMPLES_PER_BLOCK = 1024

# a1 copies for codes 0..3 (code 1 is a missing call, kept as -1).
CODE_TO_A1_COPIES = np.array([2, -1, 1, 0], dtype=np.int8)
# a1 copies of the four samples held by each possible byte value, low bits first.
BYTE_TO_A1_COPIES = CODE_TO_A1_COPIES[(np.arange(256)[:, None] >> (2 * np.arange(4))) & 3]


def unpack_codes(codes, n_samples: int) -> np.ndarray:
    """Decode equally long packed code strings into a (rows, n_samples) int8 matrix.

    Values are a1 copies (0, 1, 2) and -1 for a missing call.
    """
    width = (n_samples + 3) // 4
    buf = bytearray()
    for c in codes:
        c = bytes(c)[:width]
        buf += c + b"\x00" * (width - len(c))
    packed = np.frombuffer(bytes(buf), dtype=np.uint8).reshape(len(codes), width)
    return BYTE_TO_A1_COPIES[packed].reshape(len(codes), width * 4)[:, :n_samples]


def sample_blocks(cohort_samples: DataFrame) -> DataFrame:
    """Per sample block, how many cohort samples it has and where they lie.

    Columns: sample_block int, n_samples int, offsets array<int>. ``offsets`` is null where the
    samples fill the block from its start, as they do in almost all blocks, so a row is a few
    bytes.
    """
    samples = cohort_samples.select(
        F.floor(F.col("sample_index") / SAMPLES_PER_BLOCK).cast("int").alias("sample_block"),
        F.pmod(F.col("sample_index"), F.lit(SAMPLES_PER_BLOCK)).cast("int").alias("offset"))
    found = samples.groupBy("sample_block").agg(F.array_sort(F.collect_set("offset")).alias("_o"))
    n = F.size("_o")
    return found.select("sample_block", n.alias("n_samples"), F.when(F.element_at("_o", -1) != n - 1, F.col("_o")).alias("offsets"))


def real_offsets(rows) -> np.ndarray:
    """The offsets of the cohort samples in the block that ``rows`` (a pandas frame) belong to."""
    offsets = rows["offsets"].iloc[0]
    return np.arange(int(rows["n_samples"].iloc[0])) if offsets is None else np.asarray(offsets, dtype=np.int64)


def with_sample_offsets(genotype_packed: DataFrame, cohort_samples: DataFrame) -> DataFrame:
    """Genotype rows with the number and offsets of the real samples of their block."""
    blocks = sample_blocks(cohort_samples)
    return genotype_packed.join(blocks, "sample_block")


def variant_orientation(cohort_variants: DataFrame) -> DataFrame:
    """Per variant: a1, a2 and whether a1 is the id's alt allele (dosage = a1 copies)."""
    parts = parse_cohort_id(F.col("variant_id"))
    return cohort_variants.select(
        "variant_id", "a1", "a2", (F.col("a1") == parts["alt"]).alias("a1_is_alt"))


def decode_genotypes(genotype_packed: DataFrame, cohort_variants: DataFrame,
                     cohort_samples: DataFrame) -> DataFrame:
    """Long dosage table: one row per genotyped variant and cohort sample.

    ``dosage`` counts copies of the id's alt allele: the a1 copies when a1 is the id's
    alt, else 2 minus them; null for a missing call. Columns: variant_id, sample_id, dosage.
    """
    # One narrow row per panel variant, shipped to the genotype scan when small enough so
    # the packed rows are expanded where they are read.
    oriented = genotype_packed.join(variant_orientation(cohort_variants), "variant_id")
    # A byte is read once and then split into its four samples.
    i = F.col("_i")
    packed = oriented.select(
        "variant_id", "a1_is_alt", "sample_block", "codes", F.explode(F.sequence(F.lit(0), F.length("codes") - 1)).alias("_i")
    ).select(
        "variant_id", "a1_is_alt", (F.col("sample_block").cast("bigint") * SAMPLES_PER_BLOCK + i * 4).alias("_first"),
        F.conv(F.hex(F.substring("codes", i + 1, F.lit(1))), 16, 10).cast("int").alias("_byte"))
    k = F.col("_k")
    code = F.call_function("shiftright", F.col("_byte"), k * 2).bitwiseAND(F.lit(3))
    copies = F.when(code == 0, F.lit(2.0)).when(code == 2, F.lit(1.0)).when(code == 3, F.lit(0.0))
    cells = packed.select("variant_id", "a1_is_alt", "_first", "_byte", F.explode(F.array(*map(F.lit, range(4)))).alias("_k")).select(
        "variant_id", "a1_is_alt", (F.col("_first") + k).alias("sample_index"), copies.alias("a1_copies"))
    samples = cohort_samples.select("sample_id", "sample_index")
    dosage = F.when(F.col("a1_is_alt"), F.col("a1_copies")).otherwise(2.0 - F.col("a1_copies"))
    return cells.join(samples, "sample_index").select("variant_id", "sample_id", dosage.alias("dosage"))
