-- Rows of the newest fit of every (study, chrom).
WITH latest AS (
    SELECT w.* FROM fitted_weights w
    JOIN (SELECT study, chrom, max(fitted_at) AS fitted_at FROM fitted_weights GROUP BY study, chrom) m
      ON w.study = m.study AND w.chrom = m.chrom AND w.fitted_at = m.fitted_at)
SELECT study, chrom, snp, pos, a1, a2, weight, fitted_at FROM latest
