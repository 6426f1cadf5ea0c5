-- Published lines split on their file's delimiter.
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
SELECT l.line_id, l.filename, l.line_no, string_split(l.line, s.delim) AS fields,
       CAST(len(string_split(l.line, s.delim)) AS INTEGER) AS n_fields, CAST(s.header_fields AS INTEGER) AS header_fields
FROM sumstat_lines l JOIN study_idx s ON l.filename = s.study
