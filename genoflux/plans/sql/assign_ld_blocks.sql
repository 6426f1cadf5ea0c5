-- Single-base panel variants with their LD block.
WITH panel AS (
    SELECT variant_id,
           regexp_replace(split_part(variant_id, '_', 1), '^chr', '') AS chrom,
           TRY_CAST(split_part(variant_id, '_', 2) AS BIGINT) AS pos,
           split_part(variant_id, '_', 3) AS ref,
           split_part(variant_id, '_', 4) AS alt
    FROM cohort_variants),
blocks AS (SELECT DISTINCT ON (chrom, start) chrom, start, "end" FROM ld_blocks),
assigned AS (
    SELECT variant_id, chrom, start, "end" FROM (
        SELECT p.variant_id, b.chrom, b.start, b."end",
               row_number() OVER (PARTITION BY p.variant_id ORDER BY b.start DESC, b."end" DESC) AS rn
        FROM panel p JOIN blocks b ON b.chrom = (CASE WHEN starts_with(p.chrom, 'chr') THEN p.chrom ELSE 'chr' || p.chrom END)
             AND b.start <= p.pos AND p.pos < b."end"
        WHERE regexp_full_match(p.ref, '[ACGT]') AND regexp_full_match(p.alt, '[ACGT]'))
    WHERE rn = 1)
SELECT * FROM assigned
