-- Positional weight ids rewritten as rsids.
WITH rsid_map AS (
    SELECT DISTINCT d.rsid, d.chrom, d.pos
    FROM dbsnp_sites d
    JOIN (SELECT DISTINCT chrom, pos FROM cohort_variants) p ON d.chrom = p.chrom AND d.pos = p.pos),
pos_to_rsid AS (
    SELECT chrom, pos, max(rsid) AS rsid FROM rsid_map GROUP BY chrom, pos),
ids AS (
    SELECT *, regexp_extract_all(snp, '[0-9]+') AS runs FROM fitted_weights),
ids2 AS (
    SELECT *,
           CASE WHEN contains(snp, 'rs') THEN NULL WHEN contains(snp, 'X') THEN 'X' WHEN len(runs) >= 2 THEN runs[1] END AS i_chrom,
           CASE WHEN contains(snp, 'rs') THEN NULL WHEN contains(snp, 'X') THEN TRY_CAST(runs[1] AS BIGINT)
                WHEN len(runs) >= 2 THEN TRY_CAST(runs[2] AS BIGINT) END AS i_pos
    FROM ids WHERE contains(snp, 'rs') OR len(runs) >= 1)
SELECT i.study, i.chrom, i.pos, i.a1, i.a2, i.fitted_at, i.snp, coalesce(r.rsid, i.snp) AS new_id
FROM ids2 i LEFT JOIN pos_to_rsid r ON i.i_chrom = r.chrom AND i.i_pos = r.pos
