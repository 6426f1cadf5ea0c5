-- Distinct (ref, alt) pairs per panel position, sorted.
WITH panel AS (
    SELECT variant_id,
           regexp_replace(split_part(variant_id, '_', 1), '^chr', '') AS chrom,
           TRY_CAST(split_part(variant_id, '_', 2) AS BIGINT) AS pos,
           split_part(variant_id, '_', 3) AS ref,
           split_part(variant_id, '_', 4) AS alt
    FROM cohort_variants)
SELECT chrom, pos, list_sort(list(DISTINCT {'ref': ref, 'alt': alt})) AS alleles,
       CAST(count(DISTINCT (ref, alt)) AS INTEGER) AS n_alleles
FROM panel GROUP BY chrom, pos
