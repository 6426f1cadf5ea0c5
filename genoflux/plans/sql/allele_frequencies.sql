-- SNP info with the a1 frequency among called samples.
WITH panel AS (
    SELECT variant_id,
           regexp_replace(split_part(variant_id, '_', 1), '^chr', '') AS chrom,
           TRY_CAST(split_part(variant_id, '_', 2) AS BIGINT) AS pos,
           split_part(variant_id, '_', 3) AS ref,
           split_part(variant_id, '_', 4) AS alt
    FROM cohort_variants),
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
freq AS (
    SELECT variant_id, count(a1_copies) AS n_called, sum(a1_copies) / (2.0 * count(a1_copies)) AS a1_freq
    FROM dosages GROUP BY variant_id)
SELECT v.chrom, v.variant_id, v.pos, v.a1, v.a2, CASE WHEN coalesce(f.n_called, 0) > 0 THEN f.a1_freq END AS a1_freq,
       coalesce(f.n_called, 0) AS n_called
FROM cohort_variants v LEFT JOIN freq f ON v.variant_id = f.variant_id
