-- Manifest roles checked against the header.
WITH studies AS (
    SELECT filename AS study, lower(effect_type) AS effect_type, build,
           CASE WHEN contains(header_line, chr(9)) THEN chr(9)
                WHEN contains(header_line, ',') THEN ',' ELSE ' ' END AS delim,
           header_line, variant, chrom, pos, effect_allele, other_allele, effect, pval
    FROM study_manifest WHERE origin = 'published'),
study_idx AS (
    SELECT study, effect_type, build, delim, len(string_split(header_line, delim)) AS header_fields,
           CASE WHEN variant <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), variant), 0) END AS variant_idx,
           CASE WHEN chrom <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), chrom), 0) END AS chrom_idx,
           CASE WHEN pos <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), pos), 0) END AS pos_idx,
           CASE WHEN effect_allele <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), effect_allele), 0) END AS effect_allele_idx,
           CASE WHEN other_allele <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), other_allele), 0) END AS other_allele_idx,
           CASE WHEN effect <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), effect), 0) END AS effect_idx,
           CASE WHEN pval <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), pval), 0) END AS pval_idx
    FROM studies)
SELECT study, role, "column", present FROM (
SELECT study, 'variant' AS role, variant AS "column", CASE WHEN variant = 'NA' THEN NULL ELSE list_position(string_split(header_line, delim), variant) IS NOT NULL END AS present FROM studies
UNION ALL
SELECT study, 'chrom' AS role, chrom AS "column", CASE WHEN chrom = 'NA' THEN NULL ELSE list_position(string_split(header_line, delim), chrom) IS NOT NULL END AS present FROM studies
UNION ALL
SELECT study, 'pos' AS role, pos AS "column", CASE WHEN pos = 'NA' THEN NULL ELSE list_position(string_split(header_line, delim), pos) IS NOT NULL END AS present FROM studies
UNION ALL
SELECT study, 'effect_allele' AS role, effect_allele AS "column", CASE WHEN effect_allele = 'NA' THEN NULL ELSE list_position(string_split(header_line, delim), effect_allele) IS NOT NULL END AS present FROM studies
UNION ALL
SELECT study, 'other_allele' AS role, other_allele AS "column", CASE WHEN other_allele = 'NA' THEN NULL ELSE list_position(string_split(header_line, delim), other_allele) IS NOT NULL END AS present FROM studies
UNION ALL
SELECT study, 'effect' AS role, effect AS "column", CASE WHEN effect = 'NA' THEN NULL ELSE list_position(string_split(header_line, delim), effect) IS NOT NULL END AS present FROM studies
UNION ALL
SELECT study, 'pval' AS role, pval AS "column", CASE WHEN pval = 'NA' THEN NULL ELSE list_position(string_split(header_line, delim), pval) IS NOT NULL END AS present FROM studies)
