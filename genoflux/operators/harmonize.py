"""Harmonisation of published summary statistics against the cohort panel.

Every published line is tagged in one lazy plan:

1. ``normalize_effects``: the effect becomes a finite number on the beta scale (odds
   ratios through ``ln``); non-numbers are ``effect_missing``, odds ratios <= 0 ``or_problems``.
2. ``route_variants``: ids containing ``rs`` are located through the rsid map; the others
   take chrom/pos from their columns, or from the first two digit runs of the id.
3. ``resolve_rsids`` and ``liftover_positions`` put both routes on panel coordinates.
4. ``match_alleles``: a row is kept when a panel allele pair at its position has the same
   order- and strand-free key.

Each dropped line gets the first rule it failed, in this order: ``effect_missing``,
``rsid_missing``, ``or_problems``, ``format`` (no usable coordinates, or a line shorter than
its header), ``missing_position`` (including failed lifts) and ``wrong_alleles``.

The line table is the largest input. It is bound to the manifest and lifted with broadcast
joins (narrow), then crosses a single shuffle: one lookup keyed by rsid for rsid lines and
by lifted position for positional lines. Rows without a key get a unique never-matching
key, so they spread over all tasks instead of piling up in the partition of the null key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoflux.functions.alleles import allele_key
from genoflux.functions.genomic import digits_only
from genoflux.functions.ids import digit_runs
from genoflux.functions.numbers import finite_double, whole_number
from genoflux.operators.common import spread_null_key
from genoflux.operators.liftover import TARGET_BUILD, liftover_positions, parse_chain_blocks, source_build
from genoflux.operators.mapping import build_rsid_map, panel_allele_keys, panel_positions, rsid_to_position
from genoflux.sources.sumstats import bind_roles

REASONS = ("effect_missing", "rsid_missing", "or_problems", "format", "missing_position", "wrong_alleles")


def normalized(bound: DataFrame) -> DataFrame:
    """Bound lines plus ``effect_value`` (beta scale, null unless usable) and ``effect_status``."""
    value = finite_double(F.col("effect"))
    is_or = F.col("effect_type") == "or"
    status = (F.when(value.isNull(), F.lit("effect_missing"))
              .when(is_or & (value <= 0), F.lit("or_problems"))
              .otherwise(F.lit("ok")))
    effect = F.when(status == "ok", F.when(is_or, F.log(value)).otherwise(value))
    return bound.select("*", effect.alias("effect_value"), status.alias("effect_status"))


def normalize_effects(bound: DataFrame) -> DataFrame:
    """Per line: upper-cased alleles, the effect on the beta scale and its status.

    Columns: line_id, study, a1, a2, effect, status.
    """
    return normalized(bound).select(
        "line_id", "study", F.upper("a1").alias("a1"), F.upper("a2").alias("a2"),
        F.col("effect_value").alias("effect"), F.col("effect_status").alias("status"))


def routed(bound: DataFrame) -> DataFrame:
    """Bound lines plus ``route`` ('rsid', 'position' or 'format') and ``route_chrom``/``route_pos``."""
    is_rsid = F.coalesce(F.col("variant").contains("rs"), F.lit(False))
    runs = digit_runs(F.col("variant"))
    located = F.col("located")
    chrom = F.when(located, F.col("chrom")).otherwise(F.try_element_at(runs, F.lit(1)))
    pos = whole_number(F.when(located, F.col("pos")).otherwise(F.try_element_at(runs, F.lit(2))))
    bad = F.when(located, pos.isNull()).otherwise((F.coalesce(F.size(runs), F.lit(0)) < 2) | pos.isNull())
    route = F.when(is_rsid, F.lit("rsid")).when(bad, F.lit("format")).otherwise(F.lit("position"))
    return bound.select("*", route.alias("route"),
                        F.when(route == "position", chrom).alias("route_chrom"),
                        F.when(route == "position", pos).alias("route_pos"))


def route_variants(bound: DataFrame) -> DataFrame:
    """Per line: route and, for positional lines, chrom (text) and pos. Columns: line_id, route, chrom, pos."""
    return routed(bound).select("line_id", "route", F.col("route_chrom").alias("chrom"),
                                F.col("route_pos").alias("pos"))


def resolve_rsids(bound: DataFrame, rsid_lookup: DataFrame) -> DataFrame:
    """Rsid-routed lines with the panel coordinates of their whole id text.

    ``rsid_lookup`` has one row per rsid (rsid, chrom, pos). Columns: line_id, rsid, chrom,
    pos, mapped.
    """
    rows = routed(bound).filter(F.col("route") == "rsid").select("line_id", F.col("variant").alias("rsid"))
    lookup = rsid_lookup.select("rsid", F.col("chrom").alias("_mchrom"), F.col("pos").alias("_mpos"))
    joined = rows.join(lookup, "rsid", "left")
    return joined.select("line_id", "rsid", F.col("_mchrom").alias("chrom"), F.col("_mpos").alias("pos"),
                         F.col("_mpos").isNotNull().alias("mapped"))


def lift_routed(rows: DataFrame, chain_blocks: DataFrame) -> DataFrame:
    """Routed lines plus ``lift_chrom``/``lift_pos`` for positional lines (null otherwise)."""
    probe = rows.select("*", F.col("route_chrom").alias("_lchrom"), F.col("route_pos").alias("_lpos"))
    return liftover_positions(probe, chain_blocks, chrom_col="_lchrom", pos_col="_lpos").drop("_lchrom", "_lpos")


def liftover_lines(bound: DataFrame, chain_blocks: DataFrame) -> DataFrame:
    """Positional lines moved to the panel build. Columns: line_id, lift_chrom, lift_pos."""
    rows = routed(bound).filter(F.col("route") == "position")
    return lift_routed(rows, chain_blocks).select("line_id", "lift_chrom", "lift_pos")


def allele_match_status(chrom, pos, a1, a2, keys_col: str = "_keys"):
    """'kept' / 'wrong_alleles' / 'missing_position' for a row probed against panel keys."""
    lo, hi = allele_key(a1, a2)
    row_key = F.struct(lo.alias("lo"), hi.alias("hi"))
    keys = F.col(keys_col)
    hit = F.exists(keys, lambda k: (k["lo"] == row_key["lo"]) & (k["hi"] == row_key["hi"]))
    return (F.when(keys.isNull(), F.lit("missing_position"))
            .when(F.coalesce(hit, F.lit(False)), F.lit("kept"))
            .otherwise(F.lit("wrong_alleles")))


def match_alleles(bound: DataFrame, chain_blocks: DataFrame, cohort_variants: DataFrame) -> DataFrame:
    """Positional lines with a usable effect, at lifted coordinates, tagged by allele match.

    Columns: line_id, chrom (digits only), pos, a1, a2 (upper case), status.
    """
    rows = routed(normalized(bound)).filter((F.col("route") == "position") & (F.col("effect_status") == "ok"))
    lifted = lift_routed(rows, chain_blocks).select(
        "line_id", digits_only(F.col("lift_chrom")).alias("chrom"), F.col("lift_pos").alias("pos"),
        F.upper("a1").alias("a1"), F.upper("a2").alias("a2"))
    keys = panel_allele_keys(cohort_variants).select(
        F.col("chrom").alias("_kchrom"), F.col("pos").alias("_kpos"), F.col("keys").alias("_keys"))
    probe = lifted.select("*", spread_null_key(F.col("chrom"), F.col("line_id"), "c").alias("_jchrom"))
    joined = probe.join(keys, (probe["_jchrom"] == keys["_kchrom"]) & (probe["pos"] == keys["_kpos"]), "left")
    return joined.select("line_id", "chrom", "pos", "a1", "a2",
                         allele_match_status(F.col("chrom"), F.col("pos"), F.col("a1"), F.col("a2")).alias("status"))


KEY_SEPARATOR = "\u0001"


def placement_lookup(dbsnp_sites: DataFrame, cohort_variants: DataFrame) -> DataFrame:
    """One lookup for both routes: ``key`` -> panel (chrom, pos) and its allele keys.

    Keys are ``r<sep>rsid`` (through the rsid map, one position per rsid) and
    ``p<sep>chrom<sep>pos`` (panel positions). Both halves are panel-sized, so a study line
    needs a single join, whatever its route. Columns: key, m_chrom, m_pos, keys.
    """
    panel_keys = panel_allele_keys(cohort_variants)
    by_rsid = rsid_to_position(build_rsid_map(dbsnp_sites, cohort_variants)).join(panel_keys, ["chrom", "pos"], "left")
    sep = F.lit(KEY_SEPARATOR)
    rsid_side = by_rsid.select(F.concat(F.lit("r"), sep, "rsid").alias("key"), "chrom", "pos", "keys")
    pos_side = panel_keys.select(F.concat(F.lit("p"), sep, "chrom", sep, F.col("pos").cast("string")).alias("key"),
                                 "chrom", "pos", "keys")
    return rsid_side.unionByName(pos_side).select(
        "key", F.col("chrom").alias("m_chrom"), F.col("pos").alias("m_pos"), F.col("keys").alias("_keys"))


def tag_lines(lines: DataFrame, manifest: DataFrame, dbsnp_sites: DataFrame,
              cohort_variants: DataFrame, chain_lines: DataFrame, check: bool = True,
              last_n: int | None = None, whole_lines: bool = True) -> DataFrame:
    """Every published line with its route, panel coordinates and the first rule it failed.

    ``last_n`` restricts the run to the last studies of the manifest. Without ``whole_lines`` a
    line may lack columns at its end, as long as no rule needs them.

    Lines are lifted with a broadcast chain index, then placed with one join on a key that
    is the rsid for rsid lines and the lifted position for positional lines, so each line
    crosses a single shuffle. Columns: line_id, line_no, study, route, variant, raw
    chrom/pos/effect/pval texts, a1, a2 (upper case), effect (beta scale), p, chrom, pos
    (panel coordinates), lift_failed, effect_status and reason (null for kept lines).
    """
    bound = routed(normalized(bind_roles(lines, manifest, check, last_n)))
    lifted = lift_routed(bound, parse_chain_blocks(chain_lines))
    sep = F.lit(KEY_SEPARATOR)
    lift_chrom = digits_only(F.col("lift_chrom"))
    key = (F.when(F.col("route") == "rsid", F.concat(F.lit("r"), sep, F.col("variant")))
           .when((F.col("route") == "position") & F.col("lift_pos").isNotNull(),
                 F.concat(F.lit("p"), sep, lift_chrom, sep, F.col("lift_pos").cast("string"))))
    probe = lifted.withColumn("_key", spread_null_key(key, F.col("line_id"), "k"))
    lookup = placement_lookup(dbsnp_sites, cohort_variants)
    joined = probe.join(lookup, probe["_key"] == lookup["key"], "left")
    chrom = F.when(F.col("route") == "rsid", F.col("m_chrom")).otherwise(lift_chrom)
    pos = F.when(F.col("route") == "rsid", F.col("m_pos")).otherwise(F.col("lift_pos"))
    a1, a2 = F.upper("a1"), F.upper("a2")
    status = allele_match_status(chrom, pos, a1, a2)
    reason = (F.when(F.col("effect_status") == "effect_missing", F.lit("effect_missing"))
              .when((F.col("route") == "rsid") & F.col("m_pos").isNull(), F.lit("rsid_missing"))
              .when(F.col("effect_status") == "or_problems", F.lit("or_problems"))
              .when((F.col("route") == "format") | (F.col("truncated") & F.lit(whole_lines)), F.lit("format"))
              .when(status != "kept", status))
    needs_lift = (F.col("route") == "position") & (source_build(F.col("build")) != TARGET_BUILD)
    return joined.select(
        "line_id", "line_no", "study", "route", "variant",
        F.col("chrom").alias("raw_chrom"), F.col("pos").alias("raw_pos"),
        F.col("effect").alias("raw_effect"), F.col("pval").alias("raw_pval"),
        a1.alias("a1"), a2.alias("a2"),
        F.col("effect_value").alias("effect"), F.col("pval").try_cast("double").alias("p"),
        chrom.alias("chrom"), pos.alias("pos"),
        (needs_lift & F.col("lift_pos").isNull()).alias("lift_failed"),
        "effect_status", reason.alias("reason"))


def harmonized_rows(tagged: DataFrame) -> DataFrame:
    """Kept lines in the harmonised layout: study, chrom, snp (chr{chrom}_{pos}), a1, a2, pos, beta, p."""
    kept = tagged.filter(F.col("reason").isNull())
    snp = F.concat(F.lit("chr"), F.col("chrom"), F.lit("_"), F.col("pos").cast("string"))
    return kept.select("line_id", "study", "chrom", snp.alias("snp"), "a1", "a2", "pos",
                       F.col("effect").alias("beta"), "p")


def reject_quarantine(tagged: DataFrame) -> DataFrame:
    """Dropped lines with the first rule they failed and their raw fields, for review."""
    return tagged.filter(F.col("reason").isNotNull()).select(
        "line_id", "study", "line_no", "reason", "variant", "a1", "a2",
        "raw_chrom", "raw_pos", "raw_effect", "raw_pval")


def harmonization_report(tagged: DataFrame, cohort_variants: DataFrame, lines: DataFrame) -> DataFrame:
    """Per study: line counts by route and reason, the conservation check and retention ratios.

    ``balanced`` checks input = rsid rows + positional rows + first-stage rejects, where the
    first stage is everything before position matching and the input is counted in ``lines``
    themselves, so a line that a join lost or repeated shows. ``kept_of_panel`` divides kept rows by
    the number of distinct panel positions.
    """
    first_stage = F.col("reason").isin("effect_missing", "rsid_missing", "or_problems", "format")
    aggs = [
        F.count_if((F.col("route") == "rsid") & ~F.coalesce(first_stage, F.lit(False))).alias("rsid_rows"),
        F.count_if((F.col("route") == "position") & ~F.coalesce(first_stage, F.lit(False))).alias("positional_rows"),
        F.count_if(first_stage).alias("first_stage_rejects"),
        F.count_if(F.col("lift_failed")).alias("failed_lifts"),
        F.count_if(F.col("reason").isNull()).alias("kept_rows"),
    ] + [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    counted = lines.groupBy(F.col("filename").alias("study")).agg(F.count(F.lit(1)).alias("input_lines"))
    report = tagged.groupBy("study").agg(*aggs).join(counted, "study")
    report = report.select("study", "input_lines", *[c for c in report.columns if c not in ("study", "input_lines")])
    n_positions = panel_positions(cohort_variants).agg(F.count(F.lit(1))).scalar()
    return report.select(
        "*",
        (F.col("input_lines") == F.col("rsid_rows") + F.col("positional_rows") + F.col("first_stage_rejects"))
        .alias("balanced"),
        F.try_divide(F.col("kept_rows"), F.col("input_lines")).alias("kept_of_input"),
        F.try_divide(F.col("kept_rows"), n_positions).alias("kept_of_panel"))


def model_input(harmonized: DataFrame, pos_to_rsid: DataFrame) -> DataFrame:
    """Harmonised rows as weight-model input keyed by rsid: study, SNP, A1, A2, BETA, P.

    The positional id becomes the rsid of its panel position when the map has one.
    """
    lookup = pos_to_rsid.select(F.col("chrom").alias("_c"), F.col("pos").alias("_p"), F.col("rsid").alias("_r"))
    joined = harmonized.join(lookup, (harmonized["chrom"] == lookup["_c"]) & (harmonized["pos"] == lookup["_p"]), "left")
    return joined.select("study", F.coalesce("_r", "snp").alias("SNP"), F.col("a1").alias("A1"),
                         F.col("a2").alias("A2"), F.col("beta").alias("BETA"), F.col("p").alias("P"))
