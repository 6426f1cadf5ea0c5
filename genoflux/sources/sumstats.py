"""Published study files: raw text lines bound to the manifest's column roles.

A study file arrives as one row per text line (``sumstat_lines``) and the manifest holds
its header line and the header names that fill each role. Lines are split on the
delimiter found in the header and each role takes the field at its header position.
The manifest is small and fixed (one row per study), so it is broadcast to the line scan:
binding is a narrow map with no shuffle of the lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


ROLES = ("variant", "chrom", "pos", "effect_allele", "other_allele", "effect", "pval")
REQUIRED_ROLES = ("variant", "effect_allele", "other_allele", "effect", "pval")


# Header names that delivered files use for each role, in lower case.
COMMON_NAMES = {
    "variant": ("rsid", "snp", "markername", "variant", "#id"),
    "chrom": ("chrom", "chr"),
    "pos": ("pos", "position", "bp"),
    "effect_allele": ("ea", "a1", "allele1", "alt"),
    "other_allele": ("nea", "a2", "allele2", "ref"),
    "effect": ("beta", "effect", "b", "beta_meta"),
    "pval": ("p", "pvalue", "p-value", "pval_meta"),
}


def header_delimiter(header_line: Column) -> Column:
    """Tab if the header holds a tab, else comma if it holds a comma, else one space."""
    return (F.when(header_line.contains("\t"), F.lit("\t"))
            .when(header_line.contains(","), F.lit(","))
            .otherwise(F.lit(" ")))


def split_on(text: Column, delimiter: Column) -> Column:
    """Split on every occurrence of the delimiter, keeping empty fields."""
    return (F.when(delimiter == "\t", F.split(text, "\t", -1))
            .when(delimiter == ",", F.split(text, ",", -1))
            .otherwise(F.split(text, " ", -1)))


def propose_manifest(inventory: DataFrame, known: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Manifest rows for delivered files, from their column names.

    ``inventory`` has filename, delimiter and column_names. A role takes the first column with one
    of its common names, in any case. ``known`` gives roles, ``effect_type`` (default beta) or
    ``build`` (default hg38) by file name. Adds ``missing``, the required roles without a column.
    """
    def given(field: str) -> Column:
        values = [F.when(F.col("filename") == name, F.lit(fields[field])) for name, fields in (known or {}).items() if field in fields]
        return F.coalesce(*values, F.lit(None).cast("string"))

    roles = {role: F.coalesce(given(role), F.try_element_at(F.filter("column_names", lambda n: F.lower(n).isin(*names)), F.lit(1)), F.lit("NA"))
             for role, names in COMMON_NAMES.items()}
    found = inventory.select(
        "filename", F.coalesce(given("effect_type"), F.lit("beta")).alias("effect_type"), F.coalesce(given("build"), F.lit("hg38")).alias("build"),
        F.lit("published").alias("origin"), F.expr("array_join(column_names, delimiter)").alias("header_line"),
        *[column.alias(role) for role, column in roles.items()])
    return found.withColumn("missing", F.filter(F.array(*[F.when(F.col(r) == "NA", F.lit(r)) for r in REQUIRED_ROLES]), lambda r: r.isNotNull()))


def last_studies(manifest: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows of a manifest read from Parquet, in file and row order.

    Uses the file source's ``_metadata`` (file path and row index), so it applies to a
    manifest DataFrame read straight from its files. The manifest is a small fixed table.
    """
    place = [F.col("_metadata.file_path").desc(), F.col("_metadata.row_index").desc()]
    ranked = manifest.select("*", F.row_number().over(Window.orderBy(*place)).alias("_from_end"))
    return ranked.filter(F.col("_from_end") <= n).drop("_from_end")


def published_studies(manifest: DataFrame) -> DataFrame:
    """One row per published study with its delimiter, header names and role positions.

    ``{role}_name`` is the manifest value (null for NA) and ``{role}_idx`` its 1-based
    position in the header (0 when the header lacks it, null when the role is NA).
    """
    delim = header_delimiter(F.col("header_line"))
    cols = [
        F.col("filename").alias("study"),
        F.lower(F.col("effect_type")).alias("effect_type"),
        F.col("build"),
        delim.alias("delim"),
        split_on(F.col("header_line"), delim).alias("header"),
    ]
    for role in ROLES:
        cols.append(F.when(F.col(role) != "NA", F.col(role)).alias(f"{role}_name"))
    studies = manifest.filter(F.col("origin") == "published").select(*cols)
    idx = [F.when(F.col(f"{r}_name").isNotNull(), F.array_position("header", F.col(f"{r}_name")).cast("int"))
           .alias(f"{r}_idx") for r in ROLES]
    return studies.select("*", F.size("header").alias("header_fields"), *idx)


def split_sumstat_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every published line as fields split on its file's delimiter.

    Columns: line_id, filename, line_no, fields, n_fields, header_fields.
    Lines of files absent from the manifest give no row.
    """
    studies = published_studies(manifest).select(
        F.col("study").alias("filename"), "delim", "header_fields")
    fields = split_on(F.col("line"), F.col("delim"))
    return (lines.join(studies, "filename")
            .select("line_id", "filename", "line_no", fields.alias("fields"), "header_fields")
            .select("line_id", "filename", "line_no", "fields",
                    F.size("fields").alias("n_fields"), "header_fields"))


def validate_study_headers(manifest: DataFrame) -> DataFrame:
    """One row per published study and role: the manifest value and whether the header has it.

    ``column`` is the manifest value (``NA`` included); ``present`` is null when the role is
    NA, else whether the value equals a header name.
    """
    studies = published_studies(manifest)
    entries = F.array(*[
        F.struct(F.lit(r).alias("role"), F.coalesce(F.col(r + "_name"), F.lit("NA")).alias("column"),
                 F.when(F.col(r + "_name").isNotNull(), F.coalesce(F.col(r + "_idx") > 0, F.lit(False)))
                 .alias("present"))
        for r in ROLES])
    return studies.select("study", F.inline(entries))


def require_study_columns(manifest: DataFrame) -> None:
    """Fail when a named required role is missing from its study's header line.

    Studies without any header line are not checked here: they have nothing to bind, so
    their lines get null roles and are rejected downstream. Reads one small row per study
    and role; raises ``ValueError`` listing every problem.
    """
    studies = published_studies(manifest).filter(F.col("header").isNotNull())
    checks = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r + "_name").alias("column"),
                                F.col(r + "_idx").alias("idx")) for r in REQUIRED_ROLES])
    missing = (studies.select("study", F.inline(checks))
               .filter(F.col("column").isNotNull() & (F.col("idx") == 0))
               .collect())
    if missing:
        listed = ", ".join(f"{r.study}:{r.role}={r.column!r}" for r in missing)
        raise ValueError(f"study headers lack required columns: {listed}")


def bind_roles(lines: DataFrame, manifest: DataFrame, check: bool = True, last_n: int | None = None) -> DataFrame:
    """Every line of a published study with its role values bound by header position.

    Columns: line_id, line_no, study, variant, chrom, pos, a1, a2, effect, pval, short,
    truncated, located (both chrom and pos roles are named and found in the header, so lines are
    placed by those columns rather than by the digits of their id), effect_type (lower
    case) and build.
    ``truncated`` marks lines that lack a column some role needs.
    chrom and pos stay null unless both roles are named; ``short`` marks lines with fewer
    fields than the header, whose missing roles are null. Lines of a study without a header
    have no roles and aren't short.
    With ``last_n`` only the last ``last_n`` studies of the manifest (``last_studies``) are read.
    """
    if last_n is not None:
        manifest = last_studies(manifest, last_n)
    if check:
        require_study_columns(manifest)
    studies = published_studies(manifest)
    keep = ["study", "delim", "header_fields", "effect_type", "build"] + [f"{r}_idx" for r in ROLES]
    studies = studies.select(*keep)
    fields = split_on(F.col("line"), F.col("delim"))
    parsed = (lines.join(studies, lines["filename"] == studies["study"])
              .select("line_id", "line_no", "study", "effect_type", "build", "header_fields",
                      fields.alias("fields"), *[f"{r}_idx" for r in ROLES]))

    def role(name: str) -> Column:
        idx = F.col(f"{name}_idx")
        return F.when(idx > 0, F.try_element_at("fields", idx))

    named = F.col("chrom_idx").isNotNull() & F.col("pos_idx").isNotNull()
    located = F.coalesce((F.col("chrom_idx") > 0) & (F.col("pos_idx") > 0), F.lit(False))
    return parsed.select(
        "line_id", "line_no", "study",
        role("variant").alias("variant"),
        F.when(named, role("chrom")).alias("chrom"),
        F.when(named, role("pos")).alias("pos"),
        role("effect_allele").alias("a1"),
        role("other_allele").alias("a2"),
        role("effect").alias("effect"),
        role("pval").alias("pval"),
        F.coalesce(F.size("fields") < F.col("header_fields"), F.lit(False)).alias("short"),
        (F.greatest(F.lit(0), *[F.col(f"{r}_idx") for r in ROLES]) > F.size("fields")).alias("truncated"),
        located.alias("located"),
        "effect_type", "build",
    )


def bind_study_columns(lines: DataFrame, manifest: DataFrame, check: bool = True) -> DataFrame:
    """One table of all published lines with each manifest role bound to its header column.

    Fails when a named required role is missing from its study's header. Columns:
    line_id, study, variant, chrom, pos, a1, a2, effect, pval, short.
    """
    return bind_roles(lines, manifest, check).select(
        "line_id", "study", "variant", "chrom", "pos", "a1", "a2", "effect", "pval", "short")


def trial_study_lines(lines: DataFrame, manifest: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` lines with the smallest line_no of every published study, split into fields.

    ``row_number() <= n`` lets Spark apply a per-partition group limit before the shuffle,
    so only ``n`` lines per study and partition move, however large a study is; only the
    kept lines are split.
    """
    studies = published_studies(manifest).select(F.col("study").alias("filename"), "delim")
    rank = F.row_number().over(Window.partitionBy("filename").orderBy("line_no", "line_id"))
    first = (lines.join(studies, "filename").select("line_id", "filename", "line_no", "line", "delim")
             .withColumn("_rank", rank).filter(F.col("_rank") <= n))
    return first.select("line_id", "filename", "line_no", split_on(F.col("line"), F.col("delim")).alias("fields"))
