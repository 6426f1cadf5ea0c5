"""Weight tables: newest fits, id rewriting, expansion for scoring, merging and region filters.

Weight rows are (study, chrom, snp, pos, a1, a2, weight, fitted_at); one fit covers one
(study, chrom) and shares one ``fitted_at``. Per-(study, chrom) summaries are tiny (studies x
chromosomes), so they are broadcast back instead of shuffling the weight rows by a key
that may hold a third of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoflux.functions.alleles import complement
from genoflux.functions.genomic import chrom_number
from genoflux.functions.ids import digit_runs
from genoflux.operators.ordering import ordered_rank

WEIGHT_COLUMNS = ("study", "chrom", "snp", "pos", "a1", "a2", "weight", "fitted_at")
DEFAULT_CHROMS = tuple(str(c) for c in range(1, 23))


def latest_fits(weights: DataFrame) -> DataFrame:
    """Rows of the newest fit of each (study, chrom); older fits are dropped whatever their order.

    The newest ``fitted_at`` per pair comes from a partial aggregate and is broadcast back,
    so no task ever holds a whole study. Replaying the input gives the same rows.
    """
    newest = weights.groupBy("study", "chrom").agg(F.max("fitted_at").alias("fitted_at"))
    return weights.join(newest, ["study", "chrom", "fitted_at"], "left_semi") \
        .select(*WEIGHT_COLUMNS)


def expand_weight_ids(weights: DataFrame) -> DataFrame:
    """Four ids per positional weight: as is, swapped, complemented, swapped and complemented.

    Rows with rsid ids, indels or strand-ambiguous pairs (A/T, C/G) give no rows. pos comes
    from the id; a1 and weight are unchanged. Columns: study, fitted_at, snp, expanded_id,
    pos, a1, weight (one row per input row and distinct expanded id).
    """
    parts = F.split(F.col("snp"), "_")
    x, y = F.try_element_at(parts, F.lit(3)), F.try_element_at(parts, F.lit(4))
    head = F.concat(F.try_element_at(parts, F.lit(1)), F.lit("_"), F.try_element_at(parts, F.lit(2)), F.lit("_"))
    ok = (F.col("snp").rlike(r"^chr[^_]+_[0-9]+_[ACGT]_[ACGT]$") & (complement(x) != y))
    ids = F.array_distinct(F.array(
        F.concat(head, x, F.lit("_"), y), F.concat(head, y, F.lit("_"), x),
        F.concat(head, complement(x), F.lit("_"), complement(y)),
        F.concat(head, complement(y), F.lit("_"), complement(x))))
    return weights.filter(ok).select(
        "study", "fitted_at", "snp", F.explode(ids).alias("expanded_id"),
        F.try_element_at(parts, F.lit(2)).try_cast("bigint").alias("pos"), "a1", "weight")


def ids_to_rsid(weights: DataFrame, pos_to_rsid: DataFrame) -> DataFrame:
    """Rsid-keyed copy of weight rows: positional ids become the rsid of their position.

    An id containing ``rs`` stays. Otherwise its digit runs give chrom (``X`` when the id
    contains ``X``, and then the first run is the position) and pos; the id becomes that
    position's rsid when the map has one. Ids with one digit run stay; ids without digits
    drop the row. Returns the input columns plus new_id.
    """
    runs = digit_runs(F.col("snp"))
    n_runs = F.coalesce(F.size(runs), F.lit(0))
    is_rs = F.col("snp").contains("rs")
    has_x = F.col("snp").contains("X")
    id_chrom = F.when(has_x, F.lit("X")).otherwise(F.try_element_at(runs, F.lit(1)))
    id_pos = F.when(has_x, F.try_element_at(runs, F.lit(1))).otherwise(F.try_element_at(runs, F.lit(2)))
    usable = ~is_rs & F.when(has_x, n_runs >= 1).otherwise(n_runs >= 2)
    rows = weights.filter(is_rs | (n_runs >= 1)).select(
        "*",
        F.when(usable, id_chrom).alias("_ichrom"),
        F.when(usable, id_pos.try_cast("bigint")).alias("_ipos"))
    lookup = pos_to_rsid.select(F.col("chrom").alias("_lchrom"), F.col("pos").alias("_lpos"),
                                F.col("rsid").alias("_rsid"))
    joined = rows.join(lookup, (rows["_ichrom"] == lookup["_lchrom"]) & (rows["_ipos"] == lookup["_lpos"]), "left")
    return joined.select(*[rows[c] for c in weights.columns], F.coalesce("_rsid", "snp").alias("new_id"))


def ids_to_chrompos(weights: DataFrame, rsid_lookup: DataFrame) -> DataFrame:
    """Cohort-id copy of rsid weight rows: ``chr{chrom}_{pos}_{a1}_{a2}`` from the rsid's position.

    Only rows whose snp starts with ``rs`` are output; unmapped rsids stay. Returns the
    input columns plus new_id.
    """
    rows = weights.filter(F.col("snp").startswith("rs"))
    lookup = rsid_lookup.select(F.col("rsid").alias("_rsid"), F.col("chrom").alias("_lchrom"),
                                F.col("pos").alias("_lpos"))
    joined = rows.join(lookup, rows["snp"] == lookup["_rsid"], "left")
    new_id = F.when(F.col("_lpos").isNotNull(), F.concat(
        F.lit("chr"), F.col("_lchrom"), F.lit("_"), F.col("_lpos").cast("string"), F.lit("_"),
        F.col("a1"), F.lit("_"), F.col("a2")))
    return joined.select(*[rows[c] for c in weights.columns], F.coalesce(new_id, F.col("snp")).alias("new_id"))


def merge_chromosome_weights(weights: DataFrame, chroms: Sequence[str] = DEFAULT_CHROMS) -> DataFrame:
    """Newest weights of the requested chromosomes as one ordered list per study.

    ``row_order`` is the 1-based place within the study by numeric chromosome, then pos,
    then snp (remaining columns break exact ties). Columns: study, chrom, snp, pos, a1, a2,
    weight, row_order.
    """
    rows = latest_fits(weights).filter(F.col("chrom").isin(*[str(c) for c in chroms]))
    order = [chrom_number(F.col("chrom")).asc_nulls_last(), F.col("chrom").asc(), F.col("pos").asc(),
             F.col("snp").asc(), F.col("a1").asc(), F.col("a2").asc(), F.col("weight").asc()]
    ranked = ordered_rank(rows.drop("fitted_at"), order, group_cols=["study"], name="row_order")
    return ranked.select("study", "chrom", "snp", "pos", "a1", "a2", "weight", "row_order")


def exclude_regions(weights: DataFrame, ranges: DataFrame) -> DataFrame:
    """Weight rows outside every exclusion range of their study (same chrom, start <= pos <= end).

    Ranges are a small fixed table and are broadcast; the weights do not shuffle.
    """
    r = ranges.select(F.col("study").alias("_rs"), F.col("chrom").alias("_rc"),
                                        F.col("start").alias("_start"), F.col("end").alias("_end"))
    cond = ((weights["study"] == r["_rs"]) & (weights["chrom"] == r["_rc"])
            & (weights["pos"] >= r["_start"]) & (weights["pos"] <= r["_end"]))
    return weights.join(r, cond, "left_anti")


def pending_fits(manifest: DataFrame, weights: DataFrame, chroms: Sequence[str] = DEFAULT_CHROMS,
                 force: bool = False) -> DataFrame:
    """(study, chrom) pairs still to fit: every manifest study times every listed chromosome,
    minus pairs that already have weight rows (all pairs when ``force``). Exact text match.
    """
    listed = F.array(*[F.lit(str(c)) for c in chroms])
    candidates = manifest.select(F.col("filename").alias("study")).distinct() \
        .select("study", F.explode(listed).alias("chrom"))
    if force:
        return candidates
    done = weights.select("study", "chrom").distinct()
    return candidates.join(done, ["study", "chrom"], "left_anti")
