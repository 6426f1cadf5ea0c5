"""The cohort's variant panel (``.bim``) and dbSNP sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoflux.functions.ids import parse_cohort_id


def parse_panel_ids(cohort_variants: DataFrame) -> DataFrame:
    """Typed panel from the ids ``chr{chrom}_{pos}_{ref}_{alt}``; the .bim columns are not used.

    Columns: variant_id, chrom, pos, ref, alt.
    """
    parts = parse_cohort_id(F.col("variant_id"))
    return cohort_variants.select(
        "variant_id", parts["chrom"].alias("chrom"), parts["pos"].alias("pos"),
        parts["ref"].alias("ref"), parts["alt"].alias("alt"))


def dbsnp_positions(dbsnp_sites: DataFrame) -> DataFrame:
    """dbSNP rows reduced to (rsid, chrom, pos); alleles and info are not used."""
    return dbsnp_sites.select("rsid", "chrom", "pos")
