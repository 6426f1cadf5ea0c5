-- Rows and chromosomes written per study in the release.
WITH latest AS (
    SELECT w.* FROM fitted_weights w
    JOIN (SELECT study, chrom, max(fitted_at) AS fitted_at FROM fitted_weights GROUP BY study, chrom) m
      ON w.study = m.study AND w.chrom = m.chrom AND w.fitted_at = m.fitted_at)
SELECT study, count(*) AS rows_written, CAST(count(DISTINCT chrom) AS INTEGER) AS n_chroms FROM latest GROUP BY study
