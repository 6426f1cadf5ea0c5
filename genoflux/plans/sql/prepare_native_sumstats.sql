-- Native results as model input with cohort ids.
WITH x AS (SELECT 1)
SELECT pheno, 'chr' || chrom || '_' || CAST(pos AS VARCHAR) || '_' || ref || '_' || alt AS snp,
       alt AS a1, ref AS a2, beta, pval FROM native_sumstats
