-- Scores of every sample for the first study (by name) of the weights.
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
exp_src AS (
    SELECT study, fitted_at, snp, a1, weight,
           split_part(snp, '_', 1) || '_' || split_part(snp, '_', 2) || '_' AS head,
           split_part(snp, '_', 3) AS x, split_part(snp, '_', 4) AS y,
           TRY_CAST(split_part(snp, '_', 2) AS BIGINT) AS pos
    FROM latest
    WHERE regexp_full_match(snp, 'chr[^_]+_[0-9]+_[ACGT]_[ACGT]')
      AND translate(split_part(snp, '_', 3), 'ACGT', 'TGCA') <> split_part(snp, '_', 4)),
expanded AS (
    SELECT DISTINCT study, fitted_at, snp, expanded_id, pos, a1, weight FROM (
        SELECT *, head || x || '_' || y AS expanded_id FROM exp_src
        UNION ALL SELECT *, head || y || '_' || x FROM exp_src
        UNION ALL SELECT *, head || translate(x, 'ACGT', 'TGCA') || '_' || translate(y, 'ACGT', 'TGCA') FROM exp_src
        UNION ALL SELECT *, head || translate(y, 'ACGT', 'TGCA') || '_' || translate(x, 'ACGT', 'TGCA') FROM exp_src)),
cands AS (
    SELECT e.study, e.expanded_id AS variant_id, e.a1, e.weight
    FROM expanded e JOIN panel p ON e.expanded_id = p.variant_id
    WHERE e.a1 = p.ref OR e.a1 = p.alt),
matched AS (
    SELECT study, variant_id, any_value(a1) AS a1, any_value(weight) AS weight
    FROM cands GROUP BY study, variant_id HAVING count(*) = 1),
used AS (SELECT study, 'all' AS variant_set, variant_id, a1, weight FROM matched WHERE study = (SELECT min(study) FROM fitted_weights)),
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
SELECT sample_id, allele_ct, dosage_sum, score_sum, score_avg FROM scores
