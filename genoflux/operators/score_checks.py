"""What finished scores say: their tails, their link to phenotypes and their change between releases.

Scores come as one row per (study, sample). Phenotypes come as a long table of (sample_id,
phenocode, is_case); a sample without a row for a phenotype takes no part in it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from genoflux.operators.ordering import ordered_rank

# Samples whose scores and phenotypes one task multiplies at a time.
SAMPLES_PER_GROUP = 4096
# A variance below this share of the mean square is rounding, not variation.
LEAST_VARIATION = 1e-12

MOMENTS = ("n", "sum_x", "sum_xx", "n_cases", "sum_xy")


def score_tails(scores: DataFrame, group_cols: tuple[str, ...] = ("study",), parts: int = 10) -> DataFrame:
    """The lowest and highest ``1 / parts`` of each group's samples by score_avg, ties by sample_id.

    Each tail has floor(n / parts) samples. Columns: the group's, sample_id, tail ('bottom', 'top').
    """
    sizes = scores.groupBy(*group_cols).agg(F.expr(f"count(1) div {parts}").alias("_size"), F.count(F.lit(1)).alias("_n"))
    ranked = ordered_rank(scores.select(*group_cols, "sample_id", "score_avg"), [F.col("score_avg").asc(), F.col("sample_id").asc()], group_cols)
    tail = F.when(F.col("rank") <= F.col("_size"), "bottom").when(F.col("rank") > F.col("_n") - F.col("_size"), "top")
    return ranked.join(sizes, list(group_cols)).select(*group_cols, "sample_id", tail.alias("tail")).where("tail is not null")


def tail_survival(scores: DataFrame, studies: DataFrame, follow_up: DataFrame) -> DataFrame:
    """Diagnosis-free survival by age (Kaplan-Meier) in the lowest and highest tenth of each score.

    ``studies`` names each study's phenotype (study, phenocode) and ``follow_up`` has, per sample
    and phenotype, is_case and age: at diagnosis for a case, else at the end of follow-up. One row
    per study, tail and age with a diagnosis. Columns: study, tail, age, at_risk, events, survival.
    """
    by_age = (score_tails(scores).join(studies, "study").join(follow_up, ["sample_id", "phenocode"])
              .groupBy("study", "tail", "age").agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_case").alias("events")))
    # One row per age in years is left, so these windows stay small for any cohort.
    curve = Window.partitionBy("study", "tail")
    at_risk = by_age.withColumn("at_risk", F.sum("_n").over(curve.orderBy(F.desc("age")))).where("events > 0")
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(curve.orderBy("age"))
    return at_risk.select("study", "tail", "age", "at_risk", "events", survival.alias("survival"))


def _positions(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of a column and the place of each row's value among them."""
    values = pc.unique(column)
    return values, pc.index_in(column, value_set=values).to_numpy()


def _moments(scores: pa.Table, phenotypes: pa.Table) -> pa.Table:
    """Sums over some samples for every pair of study and phenotype, by matrix products."""
    samples, row = _positions(scores.column("sample_id"))
    studies, study = _positions(scores.column("study"))
    codes, code = _positions(phenotypes.column("phenocode"))
    known = pc.index_in(phenotypes.column("sample_id"), value_set=samples).fill_null(-1).to_numpy()
    x, scored = np.zeros((2, len(studies), len(samples)))
    x[study, row], scored[study, row] = scores.column("x").to_numpy(), 1
    cases, present = np.zeros((2, len(samples), len(codes)))
    at = known >= 0
    cases[known[at], code[at]] = phenotypes.column("is_case").to_numpy()[at]
    present[known[at], code[at]] = 1
    sums = (scored @ present, x @ present, (x * x) @ present, scored @ cases, x @ cases)
    return pa.table([studies.take(pa.array(np.repeat(np.arange(len(studies)), len(codes)))),
                     codes.take(pa.array(np.tile(np.arange(len(codes)), len(studies)))), *(pa.array(s.ravel()) for s in sums)],
                    ["study", "phenocode", *MOMENTS])


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Chance of a standard normal value at least as far from 0 as ``z``."""
    return z.map(lambda value: math.erfc(abs(value) / math.sqrt(2)))


def phenotype_scan(scores: DataFrame, phenotypes: DataFrame) -> DataFrame:
    """Linear regression of case status (1 or 0) on each study's score, for every phenotype.

    Samples are dealt to tasks, which return sums per study and phenotype; so samples x studies x
    phenotypes never exists as rows. Columns: study, phenocode, n, n_cases, beta, se, z, pval. The
    last four are null for fewer than three samples or if scores or cases don't vary; z and pval
    also where the score tells cases without error.
    """
    ranges = scores.groupBy("study").agg(((F.min("score_avg") + F.max("score_avg")) / 2).alias("_middle"), F.count(F.lit(1)).alias("_n"))
    groups = (ranges.agg(F.max("_n")).first()[0] or 0) // SAMPLES_PER_GROUP + 1
    group = F.pmod(F.xxhash64("sample_id"), F.lit(groups)).alias("_group")
    # Scores are moved to the middle of their range, which changes no slope but keeps sums exact.
    moved = scores.join(ranges, "study").select(group, "study", "sample_id", (F.col("score_avg") - F.col("_middle")).alias("x"))
    cases = phenotypes.where("is_case is not null").select(group, "sample_id", "phenocode", F.col("is_case").cast("double").alias("is_case"))
    schema = "study string, phenocode string, " + ", ".join(f"{m} double" for m in MOMENTS)
    sums = moved.groupBy("_group").cogroup(cases.groupBy("_group")).applyInArrow(_moments, schema) \
        .groupBy("study", "phenocode").agg(*[F.sum(m).alias(m) for m in MOMENTS]).where("n > 0")

    n, x, xx, y, xy = map(F.col, MOMENTS)
    spread = sums.select("study", "phenocode", n.cast("bigint").alias("n"), y.cast("bigint").alias("n_cases"),
                         F.when((n >= 3) & (y > 0) & (y < n) & (xx - x * x / n > LEAST_VARIATION * xx), xx - x * x / n).alias("_xx"),
                         (xy - x * y / n).alias("_xy"), (y - y * y / n).alias("_yy"))
    fitted = spread.withColumn("beta", F.try_divide("_xy", "_xx"))
    rest = F.greatest(F.col("_yy") - F.col("beta") * F.col("_xy"), F.lit(0.0))
    fitted = fitted.withColumn("se", F.when(F.col("beta").isNotNull(), F.sqrt(F.try_divide(F.try_divide(rest, F.col("n") - 2), F.col("_xx")))))
    fitted = fitted.withColumn("z", F.try_divide("beta", "se"))
    return fitted.select("study", "phenocode", "n", "n_cases", "beta", "se", "z", F.when(F.col("z").isNotNull(), two_sided_p("z")).alias("pval"))


def release_changes(used: DataFrame, scores: DataFrame) -> DataFrame:
    """How far each study's scores move between two releases.

    ``used`` (study, variant_set, variant_id) and ``scores`` (study, variant_set, sample_id,
    score_avg) hold both, with variant_set 'previous' or 'newest'. Columns: study, n_old and n_new
    (variants used), r (correlation of the scores, null if either doesn't vary), n_left_top
    (samples that leave the highest tenth). The last two are null for studies new in the release.
    """
    def of(release: str, column: str):
        return F.when(F.col("variant_set") == release, F.col(column))

    counts = used.groupBy("study").agg(F.count_if(F.col("variant_set") == "previous").alias("n_old"), F.count_if(F.col("variant_set") == "newest").alias("n_new"))
    both = scores.groupBy("study", "sample_id").agg(F.max(of("previous", "score_avg")).alias("old"), F.max(of("newest", "score_avg")).alias("new"))
    varies = (F.min("old") < F.max("old")) & (F.min("new") < F.max("new"))
    moved = both.groupBy("study").agg(F.when(varies, F.try_divide(F.covar_pop("old", "new"), F.stddev_pop("old") * F.stddev_pop("new"))).alias("r"))
    top = score_tails(scores, ("study", "variant_set")).where("tail = 'top'").groupBy("study", "sample_id").agg(
        F.min("variant_set").alias("_first"))
    # 'newest' sorts before 'previous', so 'previous' comes first only for samples that left the top.
    left = top.groupBy("study").agg(F.count_if(F.col("_first") == "previous").alias("_left"))
    return counts.where("n_new > 0").join(moved, "study", "left").join(left, "study", "left").select(
        "study", "n_old", "n_new", "r", F.when(F.col("n_old") > 0, F.coalesce("_left", F.lit(0))).cast("bigint").alias("n_left_top"))
