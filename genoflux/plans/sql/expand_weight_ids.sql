-- Four id spellings of every positional weight.
WITH exp_src AS (
    SELECT study, fitted_at, snp, a1, weight,
           split_part(snp, '_', 1) || '_' || split_part(snp, '_', 2) || '_' AS head,
           split_part(snp, '_', 3) AS x, split_part(snp, '_', 4) AS y,
           TRY_CAST(split_part(snp, '_', 2) AS BIGINT) AS pos
    FROM fitted_weights
    WHERE regexp_full_match(snp, 'chr[^_]+_[0-9]+_[ACGT]_[ACGT]')
      AND translate(split_part(snp, '_', 3), 'ACGT', 'TGCA') <> split_part(snp, '_', 4)),
expanded AS (
    SELECT DISTINCT study, fitted_at, snp, expanded_id, pos, a1, weight FROM (
        SELECT *, head || x || '_' || y AS expanded_id FROM exp_src
        UNION ALL SELECT *, head || y || '_' || x FROM exp_src
        UNION ALL SELECT *, head || translate(x, 'ACGT', 'TGCA') || '_' || translate(y, 'ACGT', 'TGCA') FROM exp_src
        UNION ALL SELECT *, head || translate(y, 'ACGT', 'TGCA') || '_' || translate(x, 'ACGT', 'TGCA') FROM exp_src))
SELECT study, fitted_at, snp, expanded_id, pos, a1, weight FROM expanded
