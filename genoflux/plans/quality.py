"""Checks before a release: study builds, score changes, and what the scores say about phenotypes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoflux.operators import builds, clumping, native, score_checks, scoring
from genoflux.operators.liftover import parse_chain_blocks
from genoflux.operators.weights import latest_fits
from genoflux.session import cut_lineage, new_run_dir
from genoflux.sources.sumstats import bind_study_columns
from genoflux.sources.tables import Tables

PREVIOUS_RELEASE = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
SIGNIFICANT = 1e-4


def study_scores(t: Tables) -> DataFrame:
    """score_avg of every sample for every study's newest weights, over all variants."""
    used = scoring.match_by_alleles(latest_fits(t.fitted_weights), t.cohort_variants).withColumn("variant_set", F.lit("all"))
    scores = scoring.score_sets(used, None, t.genotype_packed, t.cohort_variants, t.cohort_samples)
    return cut_lineage(scores.select("study", "sample_id", "score_avg"))


def score_phenotype_scan(spark: SparkSession, data_dir: str, phenotypes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Regress every phenotype of ``phenotypes`` on every study's score.

    Writes all associations to ``out_dir``/associations and those with a p-value below 0.0001, most
    significant first, to ``out_dir``/significant. Columns as ``score_checks.phenotype_scan``.
    """
    out = out_dir or new_run_dir(spark, "phenotype_scan")
    score_checks.phenotype_scan(study_scores(Tables(spark, data_dir)), phenotypes).write.mode("overwrite").parquet(f"{out}/associations")
    found = spark.read.parquet(f"{out}/associations")
    found.where(F.col("pval") < SIGNIFICANT).orderBy("pval", "study", "phenocode").write.mode("overwrite").parquet(f"{out}/significant")
    return found


def score_tail_survival(spark: SparkSession, data_dir: str, follow_up: DataFrame) -> DataFrame:
    """Survival curves of the samples with the lowest and highest scores of each study that has a phenotype."""
    t = Tables(spark, data_dir)
    studies = t.study_manifest.where("phenocode != 'NA'").select(F.col("filename").alias("study"), "phenocode")
    return score_checks.tail_survival(study_scores(t), studies, follow_up)


def compare_release_scores(spark: SparkSession, data_dir: str, cutoff: dt.datetime = PREVIOUS_RELEASE) -> DataFrame:
    """How far each study's scores move from the weights fitted before ``cutoff`` to the newest.

    Both releases are scored in one pass over the genotypes.
    """
    t = Tables(spark, data_dir)
    releases = {"previous": t.fitted_weights.where(F.col("fitted_at") < F.lit(cutoff)), "newest": t.fitted_weights}
    old, new = (scoring.match_by_alleles(latest_fits(fits), t.cohort_variants).withColumn("variant_set", F.lit(name)) for name, fits in releases.items())
    used = cut_lineage(old.unionByName(new))
    scores = cut_lineage(scoring.score_sets(used, None, t.genotype_packed, t.cohort_variants, t.cohort_samples))
    return score_checks.release_changes(used, scores)


def check_study_builds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the build each study declares with the one its positions agree with.

    Writes the studies whose declared build isn't a best one to ``out_dir``/wrong_builds.
    """
    t, out = Tables(spark, data_dir), out_dir or new_run_dir(spark, "study_builds")
    bound = bind_study_columns(t.sumstat_lines, t.study_manifest)
    found = cut_lineage(builds.build_agreement(bound, t.study_manifest, t.dbsnp_sites, parse_chain_blocks(t.chain_lines)))
    right = found.groupBy("study").agg(F.bool_or(F.col("declared") & F.col("best")).alias("_right"))
    right.where("not _right").select("study").write.mode("overwrite").parquet(f"{out}/wrong_builds")
    return found


def clump_native_effects(spark: SparkSession, data_dir: str, index_p: float = 1.0, member_p: float = 1.0, kb: int = 250, least_r2: float = 0.1) -> DataFrame:
    """Thin each cohort-native study's results to independent variants."""
    t = Tables(spark, data_dir)
    effects = native.native_in_panel(native.prepare_native_sumstats(t.native_sumstats), t.cohort_variants)
    return clumping.clump_effects(effects, t.genotype_packed, t.cohort_variants, t.cohort_samples, t.ld_blocks, index_p, member_p, kb, least_r2)
