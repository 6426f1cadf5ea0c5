-- Pairwise-complete Pearson r within LD blocks.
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
    WHERE rn = 1),
cells AS (
    SELECT g.variant_id, g.sample_block * 1024 + k AS sample_index,
           (CAST('0x' || substr(hex(g.codes), 2 * (k // 4) + 1, 2) AS INTEGER) >> (2 * (k % 4))) & 3 AS code
    FROM genotype_packed g, range(0, 4 * octet_length(g.codes)) t(k)),
decoded AS (
    SELECT c.variant_id, s.sample_id,
           CASE c.code WHEN 0 THEN 2.0 WHEN 2 THEN 1.0 WHEN 3 THEN 0.0 END AS a1_copies,
           v.a1 = p.alt AS a1_is_alt
    FROM cells c JOIN cohort_samples s ON c.sample_index = s.sample_index
    JOIN cohort_variants v ON c.variant_id = v.variant_id JOIN panel p ON p.variant_id = c.variant_id),
dosages AS (
    SELECT variant_id, sample_id, CASE WHEN a1_is_alt THEN a1_copies ELSE 2.0 - a1_copies END AS dosage,
           a1_copies FROM decoded),
pair_ids AS (
    SELECT x.chrom, x.start AS block_start, x.variant_id AS variant_a, y.variant_id AS variant_b
    FROM assigned x JOIN assigned y ON x.chrom = y.chrom AND x.start = y.start AND x.variant_id < y.variant_id),
sums AS (
    SELECT q.variant_a, q.variant_b, count(*) AS n, sum(dx.dosage) AS sx, sum(dy.dosage) AS sy,
           sum(dx.dosage * dx.dosage) AS sxx, sum(dy.dosage * dy.dosage) AS syy, sum(dx.dosage * dy.dosage) AS sxy
    FROM pair_ids q JOIN dosages dx ON dx.variant_id = q.variant_a
    JOIN dosages dy ON dy.variant_id = q.variant_b AND dy.sample_id = dx.sample_id
    WHERE dx.dosage IS NOT NULL AND dy.dosage IS NOT NULL
    GROUP BY ALL)
SELECT q.chrom, q.block_start, q.variant_a, q.variant_b, coalesce(s.n, 0) AS n_samples,
       CASE WHEN s.n >= 2 AND s.n * s.sxx - s.sx * s.sx > 0 AND s.n * s.syy - s.sy * s.sy > 0
            THEN (s.n * s.sxy - s.sx * s.sy) / sqrt((s.n * s.sxx - s.sx * s.sx) * (s.n * s.syy - s.sy * s.sy)) END AS r
FROM pair_ids q LEFT JOIN sums s ON q.variant_a = s.variant_a AND q.variant_b = s.variant_b
