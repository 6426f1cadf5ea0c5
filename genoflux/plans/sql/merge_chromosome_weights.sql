-- Newest weights of chromosomes 1-22 in natural order per study.
WITH latest AS (
    SELECT w.* FROM fitted_weights w
    JOIN (SELECT study, chrom, max(fitted_at) AS fitted_at FROM fitted_weights GROUP BY study, chrom) m
      ON w.study = m.study AND w.chrom = m.chrom AND w.fitted_at = m.fitted_at)
SELECT study, chrom, snp, pos, a1, a2, weight,
       row_number() OVER (PARTITION BY study ORDER BY TRY_CAST(chrom AS BIGINT), chrom, pos, snp, a1, a2, weight) AS row_order
FROM latest WHERE chrom IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11', '12', '13', '14', '15', '16', '17', '18', '19', '20', '21', '22')
