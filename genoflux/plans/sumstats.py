"""Published study jobs: reading, binding, routing, lifting, matching and harmonising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoflux.operators import harmonize as hz
from genoflux.operators import liftover as lo
from genoflux.operators import mapping
from genoflux.functions.genomic import natural_order
from genoflux.session import cut_lineage, new_run_dir
from genoflux.sources import files
from genoflux.sources import sumstats as ss
from genoflux.sources.tables import Tables


def split_sumstat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ss.split_sumstat_lines(t.sumstat_lines, t.study_manifest)


def bind_study_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ss.bind_study_columns(t.sumstat_lines, t.study_manifest)


def validate_study_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.validate_study_headers(Tables(spark, data_dir).study_manifest)


def trial_study_lines(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    t = Tables(spark, data_dir)
    return ss.trial_study_lines(t.sumstat_lines, t.study_manifest, n)


def _bound(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ss.bind_roles(t.sumstat_lines, t.study_manifest)


def normalize_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return hz.normalize_effects(_bound(spark, data_dir))


def route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return hz.route_variants(_bound(spark, data_dir))


def resolve_rsids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lookup = mapping.rsid_to_position(mapping.build_rsid_map(t.dbsnp_sites, t.cohort_variants))
    return hz.resolve_rsids(_bound(spark, data_dir), lookup)


def parse_chain_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return lo.parse_chain_blocks(Tables(spark, data_dir).chain_lines)


def liftover_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hz.liftover_lines(_bound(spark, data_dir), lo.parse_chain_blocks(t.chain_lines))


def match_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hz.match_alleles(_bound(spark, data_dir), lo.parse_chain_blocks(t.chain_lines), t.cohort_variants)


def tagged_lines(spark: SparkSession, data_dir: str, last_n: int | None = None, whole_lines: bool = True) -> DataFrame:
    t = Tables(spark, data_dir)
    return hz.tag_lines(t.sumstat_lines, t.study_manifest, t.dbsnp_sites, t.cohort_variants, t.chain_lines,
                        last_n=last_n, whole_lines=whole_lines)


def harmonize_sumstats(spark: SparkSession, data_dir: str, out_dir: str | None = None, last_n: int | None = None) -> DataFrame:
    """Harmonised rows of every published study (the kept lines on panel coordinates).

    Lines are tagged once. Dropped ones are written to ``out_dir``/rejects with the first rule
    they failed. ``last_n`` harmonises only the last studies of the manifest.
    """
    tagged = cut_lineage(tagged_lines(spark, data_dir, last_n))
    hz.reject_quarantine(tagged).write.mode("overwrite").parquet(f"{out_dir or new_run_dir(spark, 'harmonized')}/rejects")
    return hz.harmonized_rows(tagged)


def sumstat_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return hz.reject_quarantine(tagged_lines(spark, data_dir))


def harmonization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hz.harmonization_report(tagged_lines(spark, data_dir), t.cohort_variants, t.sumstat_lines)


def harmonized_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    pos_to_rsid = mapping.position_to_rsid(mapping.build_rsid_map(t.dbsnp_sites, t.cohort_variants))
    return hz.model_input(hz.harmonized_rows(tagged_lines(spark, data_dir)), pos_to_rsid)


def write_harmonized(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the harmonised rows (CHR SNP A1 A2 BP BETA P, with header) and the rejects per
    study as gzip tab-separated files, plus the harmonisation report as Parquet; return the
    report. Lines are tagged once and stored, so both outputs come from one pass.
    """
    out = out_dir or new_run_dir(spark, "harmonized")
    tagged = cut_lineage(tagged_lines(spark, data_dir))
    rows = hz.harmonized_rows(tagged).select(
        "study", F.col("chrom").alias("CHR"), F.col("snp").alias("SNP"), F.col("a1").alias("A1"),
        F.col("a2").alias("A2"), F.col("pos").alias("BP"), F.col("beta").alias("BETA"), F.col("p").alias("P"))
    files.write_tsv_per_study(rows, f"{out}/harmonized", natural_order(F.col("CHR"), F.col("BP"), F.col("SNP")),
                              header=True)
    files.write_tsv_per_study(hz.reject_quarantine(tagged).drop("line_id"), f"{out}/rejects",
                              [F.col("line_no").asc()], header=True)
    t = Tables(spark, data_dir)
    report = hz.harmonization_report(tagged, t.cohort_variants, t.sumstat_lines)
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
