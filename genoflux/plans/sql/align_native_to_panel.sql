-- Native effects aligned to the panel's allele order.
WITH nat AS (
    SELECT DISTINCT pheno, chrom, pos, alt AS ea, ref AS oa, beta, pval FROM native_sumstats
    WHERE beta IS NOT NULL AND pval IS NOT NULL),
cv AS (
    SELECT variant_id, chrom, pos, a1, a2 FROM cohort_variants
    WHERE regexp_full_match(a1, '[ACGT]') AND regexp_full_match(a2, '[ACGT]') AND translate(regexp_replace(a1, '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') <> a2),
al AS (
    SELECT n.pheno, c.variant_id, c.a1, c.a2, n.beta, n.pval,
           CASE WHEN n.ea = c.a1 OR translate(regexp_replace(n.ea, '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') = c.a1 THEN 1 ELSE -1 END AS orientation
    FROM nat n JOIN cv c ON n.chrom = c.chrom AND n.pos = c.pos
    WHERE regexp_full_match(n.ea, '[ACGT]') AND regexp_full_match(n.oa, '[ACGT]') AND translate(regexp_replace(n.ea, '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') <> n.oa
      AND ((n.ea = c.a1 AND n.oa = c.a2) OR (n.ea = c.a2 AND n.oa = c.a1)
           OR (translate(regexp_replace(n.ea, '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') = c.a1 AND translate(regexp_replace(n.oa, '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') = c.a2)
           OR (translate(regexp_replace(n.ea, '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') = c.a2 AND translate(regexp_replace(n.oa, '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') = c.a1))),
aligned AS (
    SELECT pheno, variant_id, a1, a2, beta, pval, CAST(orientation AS INTEGER) AS orientation FROM (
        SELECT *, row_number() OVER (PARTITION BY pheno, variant_id ORDER BY pval, beta, orientation DESC) AS rn FROM al)
    WHERE rn = 1)
SELECT * FROM aligned
