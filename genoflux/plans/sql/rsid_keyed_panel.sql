-- Each cohort variant with its position's rsid, else its own id.
WITH rsid_map AS (
    SELECT DISTINCT d.rsid, d.chrom, d.pos
    FROM dbsnp_sites d
    JOIN (SELECT DISTINCT chrom, pos FROM cohort_variants) p ON d.chrom = p.chrom AND d.pos = p.pos),
pos_to_rsid AS (
    SELECT chrom, pos, max(rsid) AS rsid FROM rsid_map GROUP BY chrom, pos)
SELECT c.variant_id, coalesce(r.rsid, c.variant_id) AS new_id
FROM cohort_variants c LEFT JOIN pos_to_rsid r ON c.chrom = r.chrom AND c.pos = r.pos
