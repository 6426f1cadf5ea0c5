"""Find out which genome build a study's positions are really on.

Lines that name both an rsid and a position are lifted as if their study were on each build in
turn. Only on the right build do they arrive where dbSNP has the rsid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoflux.functions.ids import strip_chr
from genoflux.operators.liftover import TARGET_BUILD, liftover_positions, source_build
from genoflux.sources.panel import dbsnp_positions

BUILDS = ("hg18", "hg19", TARGET_BUILD)


def build_agreement(bound: DataFrame, manifest: DataFrame, dbsnp_sites: DataFrame, chain_blocks: DataFrame) -> DataFrame:
    """How many lines of each study agree with dbSNP on each build.

    ``bound`` holds bound study lines (study, variant, chrom, pos). Lines count whose variant is a
    dbSNP rsid and whose position is a number. Columns: study, build, n_lines, n_agree, declared
    (the manifest names this build), best (some agree, and on no other build more).
    """
    places = dbsnp_positions(dbsnp_sites).groupBy(F.col("rsid").alias("variant")).agg(F.collect_set(F.struct("chrom", "pos")).alias("places"))
    lines = bound.where(F.col("chrom").isNotNull() & F.col("pos").rlike(r"\A[0-9]+\z")).select(
        "study", "variant", "chrom", F.col("pos").try_cast("bigint").alias("pos"), F.lit("N").alias("a1"), F.lit("N").alias("a2"))
    each = lines.join(places, "variant").withColumn("build", F.explode(F.array(*map(F.lit, BUILDS))))
    lifted = liftover_positions(each, chain_blocks)
    agrees = F.coalesce(F.exists("places", lambda p: (p["chrom"] == strip_chr(F.col("lift_chrom"))) & (p["pos"] == F.col("lift_pos"))), F.lit(False))
    counts = lifted.groupBy("study", "build").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(agrees).alias("n_agree"))
    declared = manifest.select(F.col("filename").alias("study"), source_build(F.col("build")).alias("_declared"))
    most = F.max("n_agree").over(Window.partitionBy("study"))  # three rows per study
    return counts.join(declared, "study").select("study", "build", "n_lines", "n_agree", (F.col("build") == F.col("_declared")).alias("declared"),
                                                 ((F.col("n_agree") > 0) & (F.col("n_agree") == most)).alias("best"))
