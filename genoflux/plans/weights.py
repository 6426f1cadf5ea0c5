"""Weight-table jobs: newest fits, release files, resume lists, id rewriting and regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from genoflux.operators import mapping
from genoflux.operators import weights as wt
from genoflux.session import new_run_dir
from genoflux.sources.regions import study_region_ranges as region_ranges
from genoflux.sources.tables import Tables
from genoflux.streaming import weight_store

ID_COLUMNS = ("study", "chrom", "pos", "a1", "a2", "fitted_at", "snp", "new_id")


def upsert_weight_fits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the fitted weights into a weights table partitioned by study and chrom and
    return the table's rows (the newest fit of every pair)."""
    t = Tables(spark, data_dir)
    table = out_dir or new_run_dir(spark, "weights_table")
    weight_store.upsert(t.fitted_weights, table)
    return weight_store.read(spark, table)


def release_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "release")
    return weight_store.write_release(wt.latest_fits(t.fitted_weights), out)


def resume_weight_fits(spark: SparkSession, data_dir: str, chroms: Sequence[str] = wt.DEFAULT_CHROMS,
                       force: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return wt.pending_fits(t.study_manifest, t.fitted_weights, chroms, force)


def merge_chromosome_weights(spark: SparkSession, data_dir: str,
                             chroms: Sequence[str] = wt.DEFAULT_CHROMS) -> DataFrame:
    return wt.merge_chromosome_weights(Tables(spark, data_dir).fitted_weights, chroms)


def expand_weight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return wt.expand_weight_ids(Tables(spark, data_dir).fitted_weights)


def ids_to_rsid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lookup = mapping.position_to_rsid(mapping.build_rsid_map(t.dbsnp_sites, t.cohort_variants))
    return wt.ids_to_rsid(t.fitted_weights, lookup).select(*ID_COLUMNS)


def ids_to_chrompos(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lookup = mapping.rsid_to_position(mapping.build_rsid_map(t.dbsnp_sites, t.cohort_variants))
    return wt.ids_to_chrompos(t.fitted_weights, lookup).select(*ID_COLUMNS)


def study_region_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return region_ranges(t.study_manifest, t.study_regions)


def exclude_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    latest = wt.latest_fits(t.fitted_weights).drop("fitted_at")
    return wt.exclude_regions(latest, region_ranges(t.study_manifest, t.study_regions))
