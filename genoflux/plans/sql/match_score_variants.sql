-- Cohort variants each study's newest weights score.
WITH latest AS (
    SELECT w.* FROM fitted_weights w
    JOIN (SELECT study, chrom, max(fitted_at) AS fitted_at FROM fitted_weights GROUP BY study, chrom) m
      ON w.study = m.study AND w.chrom = m.chrom AND w.fitted_at = m.fitted_at),
panel AS (
    SELECT variant_id,
           regexp_replace(split_part(variant_id, '_', 1), '^chr', '') AS chrom,
           TRY_CAST(split_part(variant_id, '_', 2) AS BIGINT) AS pos,
           split_part(variant_id, '_', 3) AS ref,
           split_part(variant_id, '_', 4) AS alt
    FROM cohort_variants),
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
    FROM cands GROUP BY study, variant_id HAVING count(*) = 1)
SELECT * FROM matched
