-- One rsid per position: the greatest rsid text.
WITH rsid_map AS (
    SELECT DISTINCT d.rsid, d.chrom, d.pos
    FROM dbsnp_sites d
    JOIN (SELECT DISTINCT chrom, pos FROM cohort_variants) p ON d.chrom = p.chrom AND d.pos = p.pos),
pos_to_rsid AS (
    SELECT chrom, pos, max(rsid) AS rsid FROM rsid_map GROUP BY chrom, pos)
SELECT * FROM pos_to_rsid
