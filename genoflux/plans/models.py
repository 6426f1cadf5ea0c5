"""Weight-fitting jobs for cohort-native and published studies, and end-to-end scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoflux.operators import ld, mapping, native, shrinkage
from genoflux.operators import harmonize as hz
from genoflux.operators import weights as wt
from genoflux.operators.shrinkage import SamplerSettings, TRIAL_SETTINGS
from genoflux.plans.ld import build_ld_panel, ld_panel
from genoflux.plans.scoring import cohort_scores
from genoflux.session import cut_lineage, new_run_dir
from genoflux.sources.genotypes import variant_orientation
from genoflux.sources.tables import Tables
from genoflux.streaming import weight_store

WEIGHT_OUTPUT = ("study", "chrom", "snp", "rsid", "pos", "a1", "a2", "weight", "fitted_at")


def prepare_native_sumstats(spark: SparkSession, data_dir: str) -> DataFrame:
    return native.prepare_native_sumstats(Tables(spark, data_dir).native_sumstats)


def native_in_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return native.native_in_panel(native.prepare_native_sumstats(t.native_sumstats), t.cohort_variants)


def align_native_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return native.align_native_to_panel(t.native_sumstats, t.cohort_variants)


def native_standardized(t: Tables) -> DataFrame:
    """Standardised effects of native studies: pheno, variant_id, std_effect, n."""
    aligned = native.align_native_to_panel(t.native_sumstats, t.cohort_variants)
    return native.standardize_effects(aligned, t.study_manifest, key="pheno")


def standardize_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return native_standardized(Tables(spark, data_dir)).select("pheno", "variant_id", "std_effect")


def posterior_mean_fixed_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """(D + I)^-1 b per native study and LD block."""
    t = Tables(spark, data_dir)
    std = native_standardized(t).withColumnRenamed("pheno", "study")
    panel = cut_lineage(ld_panel(spark, data_dir))
    return shrinkage.fixed_psi_means(std, panel).select(F.col("study").alias("pheno"), "variant_id", "beta_post")


def fit_weights(spark: SparkSession, data_dir: str, std: DataFrame,
                settings: SamplerSettings = SamplerSettings(), panel: DataFrame | None = None,
                snp_info: DataFrame | None = None) -> DataFrame:
    """Shrinkage weights for standardised effects (study, variant_id, std_effect, n), in cohort
    ids and rsid form. Columns: study, chrom, snp, rsid, pos, a1, a2, weight, fitted_at.

    ``panel`` and ``snp_info`` are stored tables as ``build_ld_panel`` writes them; what is
    missing is computed from the genotypes."""
    t = Tables(spark, data_dir)
    # The panel correlates copies of each id's alt allele, while effects and weights count a1:
    # both change sign where a1 is the ref allele.
    sign = variant_orientation(t.cohort_variants).select(
        "variant_id", F.when(F.col("a1_is_alt"), 1.0).otherwise(-1.0).alias("_sign"))
    # Effects and the LD panel feed both the packing of fits into tasks and the fits;
    # storing them once keeps harmonisation and the genotype pass from running twice.
    std = cut_lineage(std.join(sign, "variant_id").select(
        "study", "variant_id", (F.col("std_effect") * F.col("_sign")).alias("std_effect"), "n"))
    panel = panel if panel is not None else cut_lineage(ld_panel(spark, data_dir))
    fitted = shrinkage.fit_effects(std, panel, settings).join(sign, "variant_id") \
        .withColumn("std_weight", F.col("std_weight") * F.col("_sign"))
    if snp_info is None:
        snp_info = ld.allele_frequencies(t.genotype_packed, t.cohort_variants, t.cohort_samples)
    per_allele = shrinkage.per_allele_weights(fitted, snp_info).filter(F.col("weight").isNotNull())
    stamped = per_allele.withColumn("fitted_at", F.current_timestamp())
    # The sampler is the costly stage: store its result once so that every later use
    # (scoring sets, writes, counts) reads it instead of refitting.
    return cut_lineage(_with_rsids(t, stamped))


def _with_rsids(t: Tables, weights: DataFrame) -> DataFrame:
    """Weights with the rsid form of their ids."""
    pos_to_rsid = mapping.position_to_rsid(mapping.build_rsid_map(t.dbsnp_sites, t.cohort_variants))
    return wt.ids_to_rsid(weights, pos_to_rsid).withColumnRenamed("new_id", "rsid").select(*WEIGHT_OUTPUT)


def _fit_missing(spark: SparkSession, data_dir: str, std: DataFrame, settings: SamplerSettings, weights_table: str | None,
                 chroms: Sequence[str] | None, force: bool, panel: DataFrame | None = None,
                 snp_info: DataFrame | None = None) -> DataFrame:
    """Fit the (study, chrom) pairs of ``std`` that ``weights_table`` lacks, or all with ``force``.

    New fits are written into the table and the whole table is returned; without a table only
    the new fits are. ``chroms`` restricts the fits to the listed chromosomes.
    """
    t = Tables(spark, data_dir)
    placed = std.join(mapping.parse_panel_ids(t.cohort_variants).select("variant_id", "chrom"), "variant_id")
    if chroms is not None:
        placed = placed.filter(F.col("chrom").isin(*[str(c) for c in chroms]))
    stored = weight_store.stored_fit_times(spark, weights_table) if weights_table else None
    if stored is not None and not force:
        placed = placed.join(stored, ["study", "chrom"], "left_anti")
    weights = fit_weights(spark, data_dir, placed, settings, panel, snp_info)
    if weights_table is None:
        return weights
    weight_store.write_partitions(weights, weights_table)
    return _with_rsids(t, weight_store.read(spark, weights_table))


def _snp_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort's allele frequencies, stored so that fits and scores share one genotype pass."""
    t = Tables(spark, data_dir)
    return cut_lineage(ld.allele_frequencies(t.genotype_packed, t.cohort_variants, t.cohort_samples))


def fit_native_weights(spark: SparkSession, data_dir: str, run_scores: bool = False,
                       weights_table: str | None = None, chroms: Sequence[str] | None = None,
                       force: bool = False, settings: SamplerSettings = SamplerSettings(),
                       panel: DataFrame | None = None, snp_info: DataFrame | None = None) -> DataFrame:
    """Cohort-native results to shrinkage weights against the cohort LD panel.

    Rows whose exact cohort id is in the panel are aligned and standardised, then fitted.
    With ``weights_table`` only (study, chrom) pairs missing from it are fitted and the
    new partitions are written into it. With ``run_scores`` the scores of every sample
    are returned instead of the weights.
    """
    t = Tables(spark, data_dir)
    in_panel = native.native_in_panel(native.prepare_native_sumstats(t.native_sumstats), t.cohort_variants)
    rows = in_panel.select("pheno", F.col("a1").alias("alt"), F.col("a2").alias("ref"), "beta", "pval",
                           F.split_part("snp", F.lit("_"), F.lit(1)).alias("_c"),
                           F.split_part("snp", F.lit("_"), F.lit(2)).alias("pos"))
    rows = rows.withColumn("chrom", F.regexp_replace("_c", "^chr", ""))
    aligned = native.align_to_panel(rows, t.cohort_variants, "pheno", "alt", "ref")
    std = native.standardize_effects(aligned, t.study_manifest, key="pheno").withColumnRenamed("pheno", "study")
    snp_info = snp_info if snp_info is not None else _snp_info(spark, data_dir)
    weights = _fit_missing(spark, data_dir, std.select("study", "variant_id", "std_effect", "n"), settings,
                           weights_table, chroms, force, panel, snp_info)
    if run_scores:
        used = weights.select("study", F.col("snp").alias("variant_id"), "a1", "weight")
        return cohort_scores(t, used, snp_info.select("variant_id", "a1_freq"))
    return weights


def score_native_studies(spark: SparkSession, data_dir: str,
                         settings: SamplerSettings = SamplerSettings()) -> DataFrame:
    """Cohort-native results to weights and then to a score per sample, study and variant set."""
    return fit_native_weights(spark, data_dir, run_scores=True, settings=settings)


def shrinkage_weights(spark: SparkSession, data_dir: str,
                      settings: SamplerSettings = SamplerSettings()) -> DataFrame:
    """Gibbs-fitted weights of every native study and chromosome, from the aligned effects."""
    t = Tables(spark, data_dir)
    std = native_standardized(t).select(F.col("pheno").alias("study"), "variant_id", "std_effect", "n")
    return fit_weights(spark, data_dir, std, settings)


def trial_weight_fit(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 1) -> DataFrame:
    """Quick trial: the fit on a seeded subset of n panel variants with 100 iterations."""
    t = Tables(spark, data_dir)
    subset = mapping.sample_variants(t.cohort_variants, n, seed)
    std = native_standardized(t).join(subset, "variant_id", "left_semi") \
        .select(F.col("pheno").alias("study"), "variant_id", "std_effect", "n")
    return fit_weights(spark, data_dir, std, TRIAL_SETTINGS)


def published_standardized(spark: SparkSession, data_dir: str, studies: DataFrame | None = None) -> DataFrame:
    """Harmonised published rows aligned to the panel and standardised: study, variant_id, std_effect, n.

    ``studies`` (study) restricts the work to some studies.
    """
    t = Tables(spark, data_dir)
    lines = t.sumstat_lines if studies is None else t.sumstat_lines.join(
        studies.select(F.col("study").alias("filename")).distinct(), "filename", "left_semi")
    tagged = hz.tag_lines(lines, t.study_manifest, t.dbsnp_sites, t.cohort_variants, t.chain_lines, whole_lines=False)
    kept = hz.harmonized_rows(tagged).select(
        "study", "chrom", "pos", "a1", "a2", "beta", F.col("p").alias("pval"))
    aligned = native.align_to_panel(kept, t.cohort_variants, "study", "a1", "a2")
    return native.standardize_effects(aligned, t.study_manifest, key="study") \
        .select("study", "variant_id", "std_effect", "n")


def fit_published_weights(spark: SparkSession, data_dir: str, settings: SamplerSettings = SamplerSettings(),
                          weights_table: str | None = None, chroms: Sequence[str] | None = None, force: bool = False,
                          panel: DataFrame | None = None, snp_info: DataFrame | None = None) -> DataFrame:
    """Published studies to shrinkage weights in cohort-id (snp) and rsid form, no scoring.

    With ``weights_table`` only pairs missing from it are fitted and the whole table is returned.
    """
    return _fit_missing(spark, data_dir, published_standardized(spark, data_dir), settings, weights_table, chroms,
                        force, panel, snp_info)


def refresh_study_weights(spark: SparkSession, data_dir: str, chroms: Sequence[str] = wt.DEFAULT_CHROMS, force: bool = False,
                          panel_dir: str | None = None, weights_table: str | None = None, out_dir: str | None = None,
                          settings: SamplerSettings = SamplerSettings()) -> DataFrame:
    """Bring the stored weights of the published studies up to date and return all of them.

    Only (study, chrom) pairs without weights are fitted, or all listed ones with ``force``, and
    only their partitions of ``weights_table`` change; a table that doesn't exist yet starts with
    the newest of the fitted weights. Fits use the LD panel and SNP info in ``panel_dir``
    (``build_ld_panel``'s output) and read no genotypes. Without that folder the panel is built,
    unless nothing is pending. Each study's weights are also written as tab-separated files, to
    ``out_dir``/cohort_ids and ``out_dir``/rsids.

    Columns: study, chrom, snp, rsid (of the position, if any), pos, a1, a2, weight, fitted
    (by this run).
    """
    t = Tables(spark, data_dir)
    out = out_dir or new_run_dir(spark, "refreshed_weights")
    table = weights_table or f"{out}/table"
    published = t.study_manifest.filter(F.col("origin") == "published")
    if weight_store.stored_fit_times(spark, table) is None:
        names = published.select(F.col("filename").alias("study"))
        weight_store.upsert(t.fitted_weights.join(names, "study", "left_semi"), table)
    pending = cut_lineage(wt.pending_fits(published, weight_store.read(spark, table), chroms, force))
    fitted = spark.createDataFrame([], "study string, chrom string")
    if not pending.isEmpty():
        if panel_dir is None:
            panel_dir = f"{out}/panel"
            build_ld_panel(spark, data_dir, panel_dir)
        of_variant = mapping.parse_panel_ids(t.cohort_variants).select("variant_id", "chrom")
        std = published_standardized(spark, data_dir, pending).join(of_variant, "variant_id").join(pending, ["study", "chrom"], "left_semi")
        fits = fit_weights(spark, data_dir, std, settings, spark.read.parquet(f"{panel_dir}/ld_panel"), spark.read.parquet(f"{panel_dir}/snp_info"))
        weight_store.write_partitions(fits, table)
        fitted = fits.select("study", "chrom").distinct()
    rsids = mapping.position_to_rsid(mapping.build_rsid_map(t.dbsnp_sites, t.cohort_variants)).select("chrom", "pos", "rsid")
    weights = cut_lineage(weight_store.read(spark, table).join(rsids, ["chrom", "pos"], "left")
                          .join(fitted.withColumn("fitted", F.lit(True)), ["study", "chrom"], "left")
                          .select("study", "chrom", "snp", "rsid", "pos", "a1", "a2", "weight", F.coalesce("fitted", F.lit(False)).alias("fitted")))
    weight_store.write_release(weights, f"{out}/cohort_ids")
    weight_store.write_release(weights.withColumn("snp", F.coalesce("rsid", "snp")), f"{out}/rsids")
    return weights


def score_published_studies(spark: SparkSession, data_dir: str,
                            settings: SamplerSettings = SamplerSettings()) -> DataFrame:
    """End to end: raw published lines to weights and a score per sample, study and variant set."""
    info = _snp_info(spark, data_dir)
    weights = fit_published_weights(spark, data_dir, settings, snp_info=info)
    used = weights.select("study", F.col("snp").alias("variant_id"), "a1", "weight")
    return cohort_scores(Tables(spark, data_dir), used, info.select("variant_id", "a1_freq"))
