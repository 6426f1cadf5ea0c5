-- One position per rsid: the greatest chrom_pos text.
WITH rsid_map AS (
    SELECT DISTINCT d.rsid, d.chrom, d.pos
    FROM dbsnp_sites d
    JOIN (SELECT DISTINCT chrom, pos FROM cohort_variants) p ON d.chrom = p.chrom AND d.pos = p.pos),
rsid_to_pos AS (
    SELECT rsid,
           arg_max(chrom, chrom || '_' || CAST(pos AS VARCHAR)) AS chrom,
           arg_max(pos, chrom || '_' || CAST(pos AS VARCHAR)) AS pos
    FROM rsid_map GROUP BY rsid)
SELECT * FROM rsid_to_pos
