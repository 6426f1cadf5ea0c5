"""Release checks against plain Python versions of the same definitions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from genoflux.operators import score_checks
from genoflux.operators.builds import build_agreement
from genoflux.plans import quality
from genoflux.sources.tables import Tables


def made_up_scores(spark, n=90):
    rng = np.random.default_rng(5)
    values = {"A": rng.normal(size=n), "B": 1e3 + rng.integers(0, 9, n) / 10, "C": np.full(n, 0.1)}
    rows = [(study, f"S{i:03d}", float(x)) for study, xs in values.items() for i, x in enumerate(xs)]
    return values, spark.createDataFrame(rows, "study string, sample_id string, score_avg double")


@pytest.mark.parametrize("per_group", [4096, 7])
def test_phenotype_scan_is_linear_regression(spark, monkeypatch, per_group):
    monkeypatch.setattr(score_checks, "SAMPLES_PER_GROUP", per_group)
    values, scores = made_up_scores(spark)
    rng = np.random.default_rng(6)
    # The samples' phenotypes are made up for the test; "none" has no case, "part" lacks samples.
    status = {"some": rng.random(90) < 0.3, "none": np.zeros(90, bool), "part": rng.random(90) < 0.5}
    known = {code: np.arange(90) % 3 > 0 if code == "part" else np.ones(90, bool) for code in status}
    rows = [(f"S{i:03d}", code, bool(case[i])) for code, case in status.items() for i in range(90) if known[code][i]]
    got = {(r.study, r.phenocode): r for r in score_checks.phenotype_scan(
        scores, spark.createDataFrame(rows, "sample_id string, phenocode string, is_case boolean")).collect()}
    assert len(got) == 9
    for (study, code), r in got.items():
        x, y = values[study][known[code]], status[code][known[code]].astype(float)
        assert (r.n, r.n_cases) == (len(x), y.sum())
        if study == "C" or code == "none":
            assert (r.beta, r.se, r.z, r.pval) == (None,) * 4
            continue
        design = np.stack([np.ones(len(x)), x - x.mean()], axis=1)
        fit, rest = np.linalg.lstsq(design, y)[:2]
        se = math.sqrt(rest[0] / (len(x) - 2) / ((x - x.mean()) ** 2).sum())
        assert (r.beta, r.se, r.z) == pytest.approx((fit[1], se, fit[1] / se), rel=1e-8)
        assert r.pval == pytest.approx(math.erfc(abs(fit[1] / se) / math.sqrt(2)), rel=1e-7)


def test_tail_survival_is_kaplan_meier(spark):
    values, scores = made_up_scores(spark)
    rng = np.random.default_rng(7)
    # Made-up follow-up of every sample.
    case, age = rng.random(90) < 0.5, rng.integers(40, 50, 90)
    follow_up = spark.createDataFrame([(f"S{i:03d}", "P", bool(case[i]), int(age[i])) for i in range(90)],
                                      "sample_id string, phenocode string, is_case boolean, age int")
    studies = spark.createDataFrame([("A", "P"), ("B", "P"), ("C", "other")], "study string, phenocode string")
    got = {(r.study, r.tail, r.age): (r.at_risk, r.events, r.survival) for r in score_checks.tail_survival(scores, studies, follow_up).collect()}
    want = {}
    for study in "AB":
        order = np.lexsort((np.arange(90), values[study]))
        for tail, members in (("bottom", order[:9]), ("top", order[-9:])):
            survival = 1.0
            for a in sorted(set(age[members][case[members]].tolist())):
                risk, events = int((age[members] >= a).sum()), int((case[members] & (age[members] == a)).sum())
                survival *= 1 - events / risk
                want[study, tail, a] = (risk, events, pytest.approx(survival))
    assert got == want


def test_release_changes(spark):
    values, newest = made_up_scores(spark)
    before = {"A": values["A"] + np.random.default_rng(8).normal(size=90), "B": np.full(90, 2.0)}
    previous = spark.createDataFrame([(s, f"S{i:03d}", float(x)) for s, xs in before.items() for i, x in enumerate(xs)], newest.schema)
    scores = newest.withColumn("variant_set", F.lit("newest")).unionByName(previous.withColumn("variant_set", F.lit("previous")))
    used = spark.createDataFrame([("A", "previous", "v1"), ("B", "previous", "v1"), ("D", "previous", "v1"),
                                  ("A", "newest", "v1"), ("A", "newest", "v2"), ("B", "newest", "v1"), ("C", "newest", "v3")],
                                 "study string, variant_set string, variant_id string")
    got = {r.study: r for r in score_checks.release_changes(used, scores).collect()}
    assert {s: (r.n_old, r.n_new) for s, r in got.items()} == {"A": (1, 2), "B": (1, 1), "C": (0, 1)}

    def top(xs):
        return set(np.lexsort((np.arange(90), xs))[-9:].tolist())

    assert got["A"].r == pytest.approx(np.corrcoef(before["A"], values["A"])[0, 1])
    assert [got[s].n_left_top for s in "AB"] == [len(top(before[s]) - top(values[s])) for s in "AB"]
    assert (got["B"].r, got["C"].r, got["C"].n_left_top) == (None, None, None)


def test_releases_are_scored_apart(spark, odd):
    t = Tables(spark, odd)
    got = {r.study: r for r in quality.compare_release_scores(spark, odd).collect()}
    fitted = {r.study: r.first for r in t.fitted_weights.groupBy("study").agg(F.min("fitted_at").alias("first")).collect()}
    assert got
    for study, r in got.items():
        new = fitted[study].replace(tzinfo=None) >= quality.PREVIOUS_RELEASE.replace(tzinfo=None)
        assert (r.n_old == 0 and r.r is None) if new else r.r is None or -1 - 1e-9 <= r.r <= 1 + 1e-9


def test_build_agreement(spark):
    # hg19 lies 100 bases before the panel's build, and hg18 covers another stretch.
    blocks = spark.createDataFrame([("hg19", 1, "chr1", 0, 1000, "chr1", 100, 1100, 5000, "+"), ("hg18", 1, "chr1", 2000, 3000, "chr1", 0, 1000, 5000, "+")],
                                   "build string, chain_id long, src_chrom string, src_start long, src_end long, dst_chrom string, dst_start long, "
                                   "dst_end long, dst_size long, strand string")
    sites = spark.createDataFrame([("rs1", "1", 150), ("rs1", "1", 350), ("rs2", "1", 300), ("rs2", "1", 300)], "rsid string, chrom string, pos bigint")
    manifest = spark.createDataFrame([("right", "hg37"), ("wrong", "hg38"), ("silent", "hg19")], "filename string, build string")
    lines = [(s, *x) for s in ("right", "wrong") for x in (("rs1", "1", "50"), ("rs1", "chr1", "250"), ("rs2", "1", "200"), ("rs2", "1", "200"),
                                                           ("rs2", "1", "201"), ("rs2", "1", "2e2"), ("rs3", "1", "50"), ("rs1", None, "50"))]
    bound = spark.createDataFrame(lines + [("silent", "rs9", "1", "5")], "study string, variant string, chrom string, pos string")
    got = {(r.study, r.build): tuple(r)[2:] for r in build_agreement(bound, manifest, sites, blocks).collect()}
    assert got == {(s, b): (5, 4 if b == "hg19" else 0, b == d, b == "hg19") for s, d in (("right", "hg19"), ("wrong", "hg38")) for b in ("hg18", "hg19", "hg38")}


def test_studies_on_a_wrong_build_are_listed(spark, sf001, out_dir):
    found = quality.check_study_builds(spark, sf001, out_dir).collect()
    wrong = {r.study for r in spark.read.parquet(f"{out_dir}/wrong_builds").collect()}
    assert found and wrong == {r.study for r in found} - {r.study for r in found if r.declared and r.best}
