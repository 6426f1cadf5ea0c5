"""Variant id parsing and rendering.

Ids come as rsids (``rs10``), positions (``7_92754574``, ``chr19_260912``, ``1:123``) and
cohort ids (``chr10_100000235_C_T``). Jobs join on typed ``(chrom, pos)`` and render ids on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digit_runs(text: Column) -> Column:
    """Maximal runs of digits, in order, as ``array<string>``."""
    return F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)


def strip_chr(chrom: Column) -> Column:
    """Chromosome name without a leading ``chr``."""
    return F.regexp_replace(chrom, "^chr", "")


def with_chr(chrom: Column) -> Column:
    """Chromosome name with exactly one leading ``chr``."""
    return F.when(chrom.startswith("chr"), chrom).otherwise(F.concat(F.lit("chr"), chrom))


def cohort_id(chrom: Column, pos: Column, ref: Column, alt: Column) -> Column:
    """Render ``chr{chrom}_{pos}_{ref}_{alt}``."""
    return F.concat(F.lit("chr"), chrom, F.lit("_"), pos.cast("string"), F.lit("_"), ref, F.lit("_"), alt)


def id_part(variant_id: Column, index: int) -> Column:
    """1-based underscore-separated part of an id; empty when absent."""
    return F.split_part(variant_id, F.lit("_"), F.lit(index))


def parse_cohort_id(variant_id: Column) -> dict[str, Column]:
    """Split ``chr{chrom}_{pos}_{ref}_{alt}`` into typed parts."""
    return {
        "chrom": strip_chr(id_part(variant_id, 1)),
        "pos": id_part(variant_id, 2).try_cast("bigint"),
        "ref": id_part(variant_id, 3),
        "alt": id_part(variant_id, 4),
    }
