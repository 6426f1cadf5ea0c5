"""Harmonisation rules on made-up study lines, and conservation of lines on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from genoflux.operators.harmonize import normalize_effects, route_variants
from genoflux.plans import sumstats


def bound_lines(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, study string, variant string, chrom string, pos string, "
                                       "a1 string, a2 string, effect string, pval string, short boolean, "
                                       "located boolean, effect_type string, build string")


def test_effect_rules(spark):
    rows = [(i, "S", "rs1", None, None, "a", "g", e, "0.1", False, False, t, "hg19")
            for i, (e, t) in enumerate([("0.5", "beta"), ("NA", "beta"), ("", "beta"), ("nan", "beta"),
                                        ("inf", "or"), ("1.2e-1", "beta"), ("2.718281828459045", "or"),
                                        ("0", "or"), ("-1", "or"), ("abc", "beta"), (None, "beta")])]
    got = {r.line_id: (r.status, r.effect, r.a1) for r in normalize_effects(bound_lines(spark, rows)).collect()}
    assert got[0] == ("ok", 0.5, "A")
    assert all(got[i][0] == "effect_missing" and got[i][1] is None for i in (1, 2, 3, 4, 9, 10))
    assert got[5][1] == 0.12 and abs(got[6][1] - 1.0) < 1e-12
    assert got[7] == ("or_problems", None, "A") and got[8][0] == "or_problems"


def test_routes(spark):
    rows = [(i, "S", v, c, p, "A", "G", "0.1", "0.1", False, loc, "beta", "hg19")
            for i, (v, c, p, loc) in enumerate([
                ("rs12", "1", "5", True), ("rs1:A:G", None, None, False), ("chr1:123", None, None, False),
                ("X:123", None, None, False), ("1:123_A_G", None, None, False), ("anything", "7", "99", True),
                ("anything", "7", "9.5", True), ("RS12", None, None, False)])]
    got = {r.line_id: (r.route, r.chrom, r.pos) for r in route_variants(bound_lines(spark, rows)).collect()}
    assert got == {0: ("rsid", None, None), 1: ("rsid", None, None), 2: ("position", "1", 123),
                   3: ("format", None, None), 4: ("position", "1", 123), 5: ("position", "7", 99),
                   6: ("format", None, None), 7: ("format", None, None)}


def test_every_line_is_kept_or_rejected_once(spark, sf001):
    tagged = sumstats.tagged_lines(spark, sf001)
    report = sumstats.harmonization_report(spark, sf001).collect()
    assert all(r.balanced for r in report)
    lines = spark.read.parquet(f"{sf001}/sumstat_lines.parquet").count()
    assert tagged.count() == lines == sum(r.input_lines for r in report)
    kept = sumstats.harmonize_sumstats(spark, sf001).count()
    rejected = sumstats.sumstat_reject_quarantine(spark, sf001).count()
    assert kept + rejected == lines


def test_named_position_columns_missing_from_header_fall_back_to_the_id(spark):
    from genoflux.sources.sumstats import bind_roles
    manifest = spark.createDataFrame(
        [("f.tsv", "beta", "SNP", "CHR", "BP", "A1", "A2", "B", "P", "hg38", "published", "SNP\tA1\tA2\tB\tP")],
        "filename string, effect_type string, variant string, chrom string, pos string, effect_allele string, "
        "other_allele string, effect string, pval string, build string, origin string, header_line string")
    lines = spark.createDataFrame([(1, "f.tsv", 1, "3:1500_A_G\tA\tG\t0.1\t0.2")],
                                  "line_id bigint, filename string, line_no bigint, line string")
    bound = bind_roles(lines, manifest, check=False)
    assert [(r.route, r.chrom, r.pos) for r in route_variants(bound).collect()] == [("position", "3", 1500)]


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        runs = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            runs.append(sorted(tuple(r) for r in sumstats.harmonize_sumstats(spark, sf001).collect()))
        assert runs[0] == runs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_last_n_studies_in_manifest_order(spark, sf001):
    from genoflux.sources.sumstats import bind_roles, last_studies
    manifest = spark.read.parquet(f"{sf001}/study_manifest.parquet")
    names = [r.filename for r in manifest.select("filename", "_metadata.row_index").orderBy("row_index").collect()]
    assert sorted(r.filename for r in last_studies(manifest, 3).collect()) == sorted(names[-3:])
    lines = spark.read.parquet(f"{sf001}/sumstat_lines.parquet")
    studies = {r.study for r in bind_roles(lines, manifest, last_n=10).select("study").distinct().collect()}
    published_tail = [r.filename for r in last_studies(manifest, 10).collect()]
    assert studies <= set(published_tail)


def test_lines_without_an_unused_last_column_are_kept_and_lost_lines_show(spark, sf001):
    from genoflux.operators import harmonize as hz
    from genoflux.sources.tables import Tables
    t = Tables(spark, sf001)
    roles = ("variant", "chrom", "pos", "effect_allele", "other_allele", "effect", "pval")
    manifest = t.study_manifest.filter("origin = 'published'").withColumn("header_line", F.concat("header_line", F.lit("\tnote")))
    tabbed = [r for r in manifest.collect() if r.header_line.count("\t") > 1]
    names = [r.filename for r in tabbed]
    assert names and all(r[role] != "note" for r in tabbed for role in roles)
    lines = t.sumstat_lines.filter(F.col("filename").isin(names))
    # The header now names a column more than any line has.
    longer = hz.tag_lines(lines, manifest.filter(F.col("filename").isin(names)), t.dbsnp_sites, t.cohort_variants, t.chain_lines)
    before = hz.tag_lines(lines, t.study_manifest, t.dbsnp_sites, t.cohort_variants, t.chain_lines)
    assert longer.filter("reason is null").count() == before.filter("reason is null").count() > 0
    report = hz.harmonization_report(before.filter("line_no > 3"), t.cohort_variants, lines)
    assert report.filter("balanced").count() == 0
