-- Panel coordinates of rsid-routed lines.
WITH rsid_map AS (
    SELECT DISTINCT d.rsid, d.chrom, d.pos
    FROM dbsnp_sites d
    JOIN (SELECT DISTINCT chrom, pos FROM cohort_variants) p ON d.chrom = p.chrom AND d.pos = p.pos),
rsid_to_pos AS (
    SELECT rsid,
           arg_max(chrom, chrom || '_' || CAST(pos AS VARCHAR)) AS chrom,
           arg_max(pos, chrom || '_' || CAST(pos AS VARCHAR)) AS pos
    FROM rsid_map GROUP BY rsid),
studies AS (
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
    FROM split),
num AS (
    SELECT *, CASE WHEN regexp_full_match(effect, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   THEN TRY_CAST(trim(effect) AS DOUBLE) END AS v
    FROM bound),
normalized AS (
    SELECT *,
           CASE WHEN v IS NULL OR NOT isfinite(v) THEN 'effect_missing'
                WHEN effect_type = 'or' AND v <= 0 THEN 'or_problems' ELSE 'ok' END AS effect_status,
           CASE WHEN v IS NULL OR NOT isfinite(v) THEN NULL
                WHEN effect_type = 'or' AND v <= 0 THEN NULL
                WHEN effect_type = 'or' THEN ln(v) ELSE v END AS effect_value
    FROM num),
runs AS (
    SELECT *, regexp_extract_all(variant, '[0-9]+') AS digit_runs,
           coalesce(contains(variant, 'rs'), false) AS is_rsid
    FROM normalized),
runs2 AS (
    SELECT *,
           CASE WHEN located THEN chrom ELSE digit_runs[1] END AS c_text,
           CASE WHEN located THEN pos ELSE digit_runs[2] END AS p_text
    FROM runs),
runs3 AS (
    SELECT *, CASE WHEN regexp_full_match(p_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(p_text) AS BIGINT) END AS p_num
    FROM runs2),
routed AS (
    SELECT *,
           CASE WHEN is_rsid THEN 'rsid'
                WHEN (CASE WHEN located THEN p_num IS NULL
                           ELSE coalesce(len(digit_runs), 0) < 2 OR p_num IS NULL END) THEN 'format'
                ELSE 'position' END AS route
    FROM runs3),
routed2 AS (
    SELECT *, CASE WHEN route = 'position' THEN c_text END AS route_chrom,
              CASE WHEN route = 'position' THEN p_num END AS route_pos
    FROM routed)
SELECT r.line_id, r.variant AS rsid, m.chrom, m.pos, m.pos IS NOT NULL AS mapped
FROM routed2 r LEFT JOIN rsid_to_pos m ON r.variant = m.rsid WHERE r.route = 'rsid'
