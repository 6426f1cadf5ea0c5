-- Manifest roles bound to header positions.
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
    FROM studies),
split AS (
    SELECT l.line_id, l.line_no, s.*, string_split(l.line, s.delim) AS fields
    FROM sumstat_lines l JOIN study_idx s ON l.filename = s.study),
bound AS (
    SELECT line_id, line_no, study, effect_type, build,
           CASE WHEN variant_idx > 0 THEN fields[variant_idx] END AS variant,
           CASE WHEN chrom_idx IS NOT NULL AND pos_idx IS NOT NULL AND chrom_idx > 0 THEN fields[chrom_idx] END AS chrom,
           CASE WHEN chrom_idx IS NOT NULL AND pos_idx IS NOT NULL AND pos_idx > 0 THEN fields[pos_idx] END AS pos,
           CASE WHEN effect_allele_idx > 0 THEN fields[effect_allele_idx] END AS a1,
           CASE WHEN other_allele_idx > 0 THEN fields[other_allele_idx] END AS a2,
           CASE WHEN effect_idx > 0 THEN fields[effect_idx] END AS effect,
           CASE WHEN pval_idx > 0 THEN fields[pval_idx] END AS pval,
           coalesce(len(fields) < header_fields, false) AS short,
           coalesce(chrom_idx > 0 AND pos_idx > 0, false) AS located
    FROM split)
SELECT line_id, study, variant, chrom, pos, a1, a2, effect, pval, short FROM bound
