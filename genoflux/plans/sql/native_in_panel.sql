-- Native model rows whose exact id is a panel id.
WITH x AS (SELECT 1)
SELECT * FROM (SELECT pheno, 'chr' || chrom || '_' || CAST(pos AS VARCHAR) || '_' || ref || '_' || alt AS snp,
       alt AS a1, ref AS a2, beta, pval FROM native_sumstats) n
WHERE snp IN (SELECT variant_id FROM cohort_variants)
