-- Row counts at each step from dbSNP to the SNP list.
WITH rsid_map AS (
    SELECT DISTINCT d.rsid, d.chrom, d.pos
    FROM dbsnp_sites d
    JOIN (SELECT DISTINCT chrom, pos FROM cohort_variants) p ON d.chrom = p.chrom AND d.pos = p.pos),
kept_pos AS (SELECT DISTINCT chrom, pos FROM rsid_map WHERE rsid IN (SELECT rsid FROM rsid_subset)),
snp_list AS (SELECT c.variant_id, c.chrom, c.pos FROM cohort_variants c
             WHERE EXISTS (SELECT 1 FROM kept_pos k WHERE k.chrom = c.chrom AND k.pos = c.pos))
SELECT 'dbsnp_rows' AS step, (SELECT count(*) FROM dbsnp_sites) AS rows
UNION ALL SELECT 'panel_variants', (SELECT count(*) FROM cohort_variants)
UNION ALL SELECT 'rsid_map_rows', (SELECT count(*) FROM rsid_map)
UNION ALL SELECT 'subset_rsids', (SELECT count(DISTINCT rsid) FROM rsid_subset)
UNION ALL SELECT 'subset_map_rows', (SELECT count(*) FROM rsid_map WHERE rsid IN (SELECT rsid FROM rsid_subset))
UNION ALL SELECT 'snp_list_variants', (SELECT count(*) FROM snp_list)
