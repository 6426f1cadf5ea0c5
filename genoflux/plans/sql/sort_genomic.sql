-- Natural genomic order rank of panel variants.
WITH x AS (SELECT 1)
SELECT variant_id, chrom, pos,
       row_number() OVER (ORDER BY CASE WHEN regexp_full_match(chrom, '[0-9]+') THEN TRY_CAST(chrom AS BIGINT) END NULLS LAST,
                                   chrom, pos, variant_id) AS rank
FROM cohort_variants
