-- Newest weights outside their study's exclusion ranges.
WITH latest AS (
    SELECT w.* FROM fitted_weights w
    JOIN (SELECT study, chrom, max(fitted_at) AS fitted_at FROM fitted_weights GROUP BY study, chrom) m
      ON w.study = m.study AND w.chrom = m.chrom AND w.fitted_at = m.fitted_at),
codes AS (
    SELECT filename AS study, trim(phenocode) AS code FROM study_manifest
    WHERE trim(phenocode) <> 'NA' AND trim(phenocode) <> ''),
items AS (
    SELECT c.study, trim(regexp_replace(unnest(string_split(coalesce(r.regions, ''), ';')), '[\r\n]', '', 'g')) AS item
    FROM codes c JOIN study_regions r ON c.code = trim(regexp_replace(r.phenocode, '^\s+|\s+$', '', 'g'))),
ranges AS (
    SELECT DISTINCT study, split_part(item, '_', 1) AS chrom,
           TRY_CAST(split_part(item, '_', 2) AS BIGINT) AS start, TRY_CAST(split_part(item, '_', 3) AS BIGINT) AS "end"
    FROM items WHERE item <> '' AND len(string_split(item, '_')) = 3
      AND regexp_full_match(split_part(item, '_', 2), '\s*[+-]?[0-9]+\s*') AND regexp_full_match(split_part(item, '_', 3), '\s*[+-]?[0-9]+\s*'))
SELECT study, chrom, snp, pos, a1, a2, weight FROM latest w
WHERE NOT EXISTS (SELECT 1 FROM ranges r WHERE r.study = w.study AND r.chrom = w.chrom AND w.pos BETWEEN r.start AND r."end")
