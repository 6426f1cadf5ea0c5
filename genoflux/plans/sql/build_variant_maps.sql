-- The rsid map: distinct dbSNP (rsid, chrom, pos) at panel positions.
WITH rsid_map AS (
    SELECT DISTINCT d.rsid, d.chrom, d.pos
    FROM dbsnp_sites d
    JOIN (SELECT DISTINCT chrom, pos FROM cohort_variants) p ON d.chrom = p.chrom AND d.pos = p.pos)
SELECT * FROM rsid_map
