-- Scores of every sample for every study, all variants and without regions.
WITH panel AS (
    SELECT variant_id,
           regexp_replace(split_part(variant_id, '_', 1), '^chr', '') AS chrom,
           TRY_CAST(split_part(variant_id, '_', 2) AS BIGINT) AS pos,
           split_part(variant_id, '_', 3) AS ref,
           split_part(variant_id, '_', 4) AS alt
    FROM cohort_variants),
cells AS (
    SELECT g.variant_id, g.sample_block * 1024 + k AS sample_index,
           (CAST('0x' || substr(hex(g.codes), 2 * (k // 4) + 1, 2) AS INTEGER) >> (2 * (k % 4))) & 3 AS code
    FROM genotype_packed g, range(0, 4 * octet_length(g.codes)) t(k)),
decoded AS (
    SELECT c.variant_id, s.sample_id,
           CASE c.code WHEN 0 THEN 2.0 WHEN 2 THEN 1.0 WHEN 3 THEN 0.0 END AS a1_copies,
           v.a1 = p.alt AS a1_is_alt
    FROM cells c JOIN cohort_samples s ON c.sample_index = s.sample_index
    JOIN cohort_variants v ON c.variant_id = v.variant_id JOIN panel p ON p.variant_id = c.variant_id),
dosages AS (
    SELECT variant_id, sample_id, CASE WHEN a1_is_alt THEN a1_copies ELSE 2.0 - a1_copies END AS dosage,
           a1_copies FROM decoded),
freq AS (
    SELECT variant_id, count(a1_copies) AS n_called, sum(a1_copies) / (2.0 * count(a1_copies)) AS a1_freq
    FROM dosages GROUP BY variant_id),
latest AS (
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
      AND regexp_full_match(split_part(item, '_', 2), '\s*[+-]?[0-9]+\s*') AND regexp_full_match(split_part(item, '_', 3), '\s*[+-]?[0-9]+\s*')),
hits AS (
    SELECT w.study, p.variant_id, upper(w.a1) AS a1, w.weight
    FROM latest w JOIN panel p ON w.chrom = p.chrom AND w.pos = p.pos
      AND ((upper(w.a1) = p.ref AND upper(w.a2) = p.alt) OR (upper(w.a1) = p.alt AND upper(w.a2) = p.ref))
    WHERE NOT starts_with(w.snp, 'rs')),
used0 AS (SELECT study, variant_id, any_value(a1) AS a1, any_value(weight) AS weight FROM hits GROUP BY ALL HAVING count(*) = 1),
noreg AS (
    SELECT u.* FROM used0 u JOIN panel p ON u.variant_id = p.variant_id
    WHERE u.study IN (SELECT study FROM ranges)
      AND NOT EXISTS (SELECT 1 FROM ranges r WHERE r.study = u.study AND r.chrom = p.chrom AND p.pos BETWEEN r.start AND r."end")),
used AS (SELECT study, 'all' AS variant_set, variant_id, a1, weight FROM used0 UNION ALL SELECT study, 'no_regions', variant_id, a1, weight FROM noreg),
used_f AS (
    SELECT u.*, v.a1 AS bim_a1, u.a1 <> v.a1 AS flip,
           CASE WHEN u.a1 <> v.a1 THEN 1 - f.a1_freq ELSE f.a1_freq END AS f
    FROM used u JOIN cohort_variants v ON u.variant_id = v.variant_id LEFT JOIN freq f ON f.variant_id = u.variant_id),
m AS (SELECT study, variant_set, count(*) AS m FROM used GROUP BY ALL),
contrib AS (
    SELECT u.study, u.variant_set, d.sample_id,
           CASE WHEN u.flip THEN 2 - d.a1_copies ELSE d.a1_copies END AS dd, u.weight, u.f
    FROM used_f u JOIN dosages d ON d.variant_id = u.variant_id),
scores AS (
    SELECT c.study, c.variant_set, c.sample_id, 2 * count(c.dd) AS allele_ct, coalesce(sum(c.dd), 0) AS dosage_sum,
           coalesce(sum(c.weight * (c.dd - 2 * c.f)), 0) AS score_sum,
           coalesce(sum(c.weight * (c.dd - 2 * c.f)), 0) / (2.0 * any_value(m.m)) AS score_avg
    FROM contrib c JOIN m ON c.study = m.study AND c.variant_set = m.variant_set
    GROUP BY c.study, c.variant_set, c.sample_id)
SELECT study, variant_set, sample_id, allele_ct, dosage_sum, score_sum, score_avg FROM scores
