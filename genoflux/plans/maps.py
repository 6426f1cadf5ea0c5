"""Map-building jobs: rsid map, panel tables, rsid lookups and coverage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoflux.operators import mapping
from genoflux.operators.ordering import sort_genomic as rank_genomic
from genoflux.session import new_run_dir
from genoflux.sources.panel import parse_panel_ids as panel_from_ids
from genoflux.sources.tables import Tables


def rsid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mapping.build_rsid_map(t.dbsnp_sites, t.cohort_variants)


def build_variant_maps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the rsid map, the panel position table, the rsid-keyed panel and the
    step counts; return the rsid map (rsid, chrom, pos) as written."""
    t = Tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "variant_maps")
    the_map = mapping.build_rsid_map(t.dbsnp_sites, t.cohort_variants)
    the_map.write.mode("overwrite").parquet(f"{out}/rsid_map")
    written = spark.read.parquet(f"{out}/rsid_map")
    panel_from_ids(t.cohort_variants).select("chrom", "pos", "ref", "alt") \
        .write.mode("overwrite").parquet(f"{out}/panel_positions")
    mapping.rsid_keyed_panel(t.cohort_variants, mapping.position_to_rsid(written)) \
        .write.mode("overwrite").parquet(f"{out}/rsid_keyed_panel")
    mapping.mapping_coverage(t.dbsnp_sites, t.cohort_variants, t.rsid_subset, written,
                             mapping.rsid_map_subset(written, t.cohort_variants, t.rsid_subset)) \
        .write.mode("overwrite").parquet(f"{out}/step_counts")
    return written


def rsid_to_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.rsid_to_position(rsid_map(spark, data_dir))


def position_to_rsid(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.position_to_rsid(rsid_map(spark, data_dir))


def rsid_keyed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mapping.rsid_keyed_panel(t.cohort_variants, mapping.position_to_rsid(rsid_map(spark, data_dir)))


def rsid_map_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mapping.rsid_map_subset(rsid_map(spark, data_dir), t.cohort_variants, t.rsid_subset)


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    the_map = rsid_map(spark, data_dir)
    snp_list = mapping.rsid_map_subset(the_map, t.cohort_variants, t.rsid_subset)
    return mapping.mapping_coverage(t.dbsnp_sites, t.cohort_variants, t.rsid_subset, the_map, snp_list)


def position_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.position_alleles(Tables(spark, data_dir).cohort_variants)


def parse_panel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_from_ids(Tables(spark, data_dir).cohort_variants)


def sort_genomic(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_genomic(Tables(spark, data_dir).cohort_variants)


def sample_panel_variants(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 1) -> DataFrame:
    return mapping.sample_variants(Tables(spark, data_dir).cohort_variants, n, seed)
