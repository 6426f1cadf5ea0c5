-- (study, chrom) pairs with no fitted weights yet.
WITH chroms AS (SELECT CAST(c AS VARCHAR) AS chrom FROM range(1, 23) t(c))
SELECT DISTINCT m.filename AS study, c.chrom FROM study_manifest m, chroms c
WHERE NOT EXISTS (SELECT 1 FROM fitted_weights w WHERE w.study = m.filename AND w.chrom = c.chrom)
