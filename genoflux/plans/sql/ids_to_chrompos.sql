-- Rsid weight ids rewritten as cohort ids.
WITH rsid_map AS (
    SELECT DISTINCT d.rsid, d.chrom, d.pos
    FROM dbsnp_sites d
    JOIN (SELECT DISTINCT chrom, pos FROM cohort_variants) p ON d.chrom = p.chrom AND d.pos = p.pos),
rsid_to_pos AS (
    SELECT rsid,
           arg_max(chrom, chrom || '_' || CAST(pos AS VARCHAR)) AS chrom,
           arg_max(pos, chrom || '_' || CAST(pos AS VARCHAR)) AS pos
    FROM rsid_map GROUP BY rsid)
SELECT w.study, w.chrom, w.pos, w.a1, w.a2, w.fitted_at, w.snp,
       coalesce('chr' || r.chrom || '_' || CAST(r.pos AS VARCHAR) || '_' || w.a1 || '_' || w.a2, w.snp) AS new_id
FROM fitted_weights w LEFT JOIN rsid_to_pos r ON w.snp = r.rsid WHERE starts_with(w.snp, 'rs')
