"""Identifier maps between dbSNP rsids and cohort panel positions.

The rsid map is the semi-join of dbSNP to the panel's positions. It is many-to-many: an
rsid can sit at two positions and a position can carry two rsids. The reductions to one
value per key use partial aggregation (``max``/``max_by``), so only one row per key and
task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoflux.functions.alleles import allele_key
from genoflux.sources.panel import dbsnp_positions, parse_panel_ids


def panel_positions(cohort_variants: DataFrame) -> DataFrame:
    """Distinct (chrom, pos) of the cohort panel (.bim columns)."""
    return cohort_variants.select("chrom", "pos").distinct()


def build_rsid_map(dbsnp_sites: DataFrame, cohort_variants: DataFrame) -> DataFrame:
    """Distinct (rsid, chrom, pos) of dbSNP sites at a panel position; alleles are ignored."""
    sites = dbsnp_positions(dbsnp_sites)
    return (sites.join(panel_positions(cohort_variants), ["chrom", "pos"], "left_semi")
            .select("rsid", "chrom", "pos").distinct())


def rsid_to_position(rsid_map: DataFrame) -> DataFrame:
    """One position per rsid: the one whose text ``chrom_pos`` is greatest by bytes."""
    text = F.concat_ws("_", "chrom", F.col("pos").cast("string"))
    best = F.max_by(F.struct("chrom", "pos"), text)
    return (rsid_map.groupBy("rsid").agg(best.alias("_p"))
            .select("rsid", F.col("_p.chrom").alias("chrom"), F.col("_p.pos").alias("pos")))


def position_to_rsid(rsid_map: DataFrame) -> DataFrame:
    """One rsid per position: the greatest by byte comparison (``rs9`` beats ``rs10``)."""
    return rsid_map.groupBy("chrom", "pos").agg(F.max("rsid").alias("rsid"))


def position_alleles(cohort_variants: DataFrame) -> DataFrame:
    """Every distinct (ref, alt) pair at each panel position, from the variant ids, sorted."""
    panel = parse_panel_ids(cohort_variants)
    pairs = F.array_sort(F.collect_set(F.struct("ref", "alt")))
    return (panel.groupBy("chrom", "pos").agg(pairs.alias("alleles"))
            .select("chrom", "pos", "alleles", F.size("alleles").alias("n_alleles")))


def panel_allele_keys(cohort_variants: DataFrame) -> DataFrame:
    """Per panel position (from ids) the set of order- and strand-free allele keys.

    Columns: chrom, pos, keys array<struct<lo,hi>>. Probed by harmonisation to decide
    whether a study row matches any panel allele pair at its position.
    """
    panel = parse_panel_ids(cohort_variants)
    lo, hi = allele_key(F.col("ref"), F.col("alt"))
    return (panel.select("chrom", "pos", F.struct(lo.alias("lo"), hi.alias("hi")).alias("key"))
            .groupBy("chrom", "pos").agg(F.collect_set("key").alias("keys")))


def subset_positions(rsid_map: DataFrame, rsid_subset: DataFrame) -> DataFrame:
    """Positions of map rows whose rsid is on the curated list."""
    return (rsid_map.join(rsid_subset.select("rsid"), "rsid", "left_semi")
            .select("chrom", "pos").distinct())


def rsid_map_subset(rsid_map: DataFrame, cohort_variants: DataFrame, rsid_subset: DataFrame) -> DataFrame:
    """Every panel variant at a position kept by the curated rsid list (all allele pairs stay)."""
    kept = subset_positions(rsid_map, rsid_subset)
    return cohort_variants.select("variant_id", "chrom", "pos").join(kept, ["chrom", "pos"], "left_semi") \
        .select("variant_id", "chrom", "pos")


def rsid_keyed_panel(cohort_variants: DataFrame, pos_to_rsid: DataFrame) -> DataFrame:
    """Each cohort variant with ``new_id``: its position's rsid, else its own id."""
    return (cohort_variants.select("variant_id", "chrom", "pos")
            .join(pos_to_rsid, ["chrom", "pos"], "left")
            .select("variant_id", F.coalesce("rsid", "variant_id").alias("new_id")))


def mapping_coverage(dbsnp_sites: DataFrame, cohort_variants: DataFrame, rsid_subset: DataFrame,
                     rsid_map: DataFrame, snp_list: DataFrame) -> DataFrame:
    """Row counts at each step from dbSNP to the final panel SNP list, one row per step."""
    subset = rsid_subset.select("rsid").distinct()

    def step(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("step"), "rows")

    steps = [
        step("dbsnp_rows", dbsnp_sites),
        step("panel_variants", cohort_variants),
        step("rsid_map_rows", rsid_map),
        step("subset_rsids", subset),
        step("subset_map_rows", rsid_map.join(subset, "rsid", "left_semi")),
        step("snp_list_variants", snp_list),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


def sample_variants(cohort_variants: DataFrame, n: int = 10_000, seed: int = 1) -> DataFrame:
    """A seeded random subset of min(n, rows) distinct panel variant ids.

    Ids are ordered by a hash of (seed, id) and the first n kept: the same seed and table
    give the same set, another seed another set. Each task keeps only its n best before
    the merge, so the cost is bounded by n per task.
    """
    ids = cohort_variants.select("variant_id").distinct()
    key = F.xxhash64(F.lit(str(seed)), F.col("variant_id"))
    return ids.orderBy(key, "variant_id").limit(n).select("variant_id")
