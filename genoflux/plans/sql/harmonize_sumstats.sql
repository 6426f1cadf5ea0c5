-- Kept published lines on panel coordinates.
WITH rsid_map AS (
    SELECT DISTINCT d.rsid, d.chrom, d.pos
    FROM dbsnp_sites d
    JOIN (SELECT DISTINCT chrom, pos FROM cohort_variants) p ON d.chrom = p.chrom AND d.pos = p.pos),
rsid_to_pos AS (
    SELECT rsid,
           arg_max(chrom, chrom || '_' || CAST(pos AS VARCHAR)) AS chrom,
           arg_max(pos, chrom || '_' || CAST(pos AS VARCHAR)) AS pos
    FROM rsid_map GROUP BY rsid),
studies AS (
    SELECT filename AS study, lower(effect_type) AS effect_type, build,
           CASE WHEN contains(header_line, chr(9)) THEN chr(9)
                WHEN contains(header_line, ',') THEN ',' ELSE ' ' END AS delim,
           header_line, variant, chrom, pos, effect_allele, other_allele, effect, pval
    FROM study_manifest WHERE origin = 'published'),
study_idx AS (
    SELECT study, effect_type, build, delim, len(string_split(header_line, delim)) AS header_fields,
           CASE WHEN variant <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), variant), 0) END AS variant_idx,
           CASE WHEN chrom <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), chrom), 0) END AS chrom_idx,
           CASE WHEN pos <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), pos), 0) END AS pos_idx,
           CASE WHEN effect_allele <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), effect_allele), 0) END AS effect_allele_idx,
           CASE WHEN other_allele <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), other_allele), 0) END AS other_allele_idx,
           CASE WHEN effect <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), effect), 0) END AS effect_idx,
           CASE WHEN pval <> 'NA' THEN coalesce(list_position(string_split(header_line, delim), pval), 0) END AS pval_idx
    FROM studies),
split AS (
    SELECT l.line_id, l.line_no, s.*, string_split(l.line, s.delim) AS fields
    FROM sumstat_lines l JOIN study_idx s ON l.filename = s.study),
bound AS (
    SELECT line_id, line_no, study, effect_type, build,
           CASE WHEN variant_idx > 0 THEN fields[variant_idx] END AS variant,
           CASE WHEN chrom_idx IS NOT NULL AND pos_idx IS NOT NULL AND chrom_idx > 0 THEN fields[chrom_idx] END AS chrom,
           CASE WHEN chrom_idx IS NOT NULL AND pos_idx IS NOT NULL AND pos_idx > 0 THEN fields[pos_idx] END AS pos,
           CASE WHEN effect_allele_idx > 0 THEN fields[effect_allele_idx] END AS a1,
           CASE WHEN other_allele_idx > 0 THEN fields[other_allele_idx] END AS a2,
           CASE WHEN effect_idx > 0 THEN fields[effect_idx] END AS effect,
           CASE WHEN pval_idx > 0 THEN fields[pval_idx] END AS pval,
           coalesce(len(fields) < header_fields, false) AS short,
           len(fields) < greatest(variant_idx, chrom_idx, pos_idx, effect_allele_idx, other_allele_idx, effect_idx, pval_idx) AS truncated,
           coalesce(chrom_idx > 0 AND pos_idx > 0, false) AS located
    FROM split),
num AS (
    SELECT *, CASE WHEN regexp_full_match(effect, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   THEN TRY_CAST(trim(effect) AS DOUBLE) END AS v
    FROM bound),
normalized AS (
    SELECT *,
           CASE WHEN v IS NULL OR NOT isfinite(v) THEN 'effect_missing'
                WHEN effect_type = 'or' AND v <= 0 THEN 'or_problems' ELSE 'ok' END AS effect_status,
           CASE WHEN v IS NULL OR NOT isfinite(v) THEN NULL
                WHEN effect_type = 'or' AND v <= 0 THEN NULL
                WHEN effect_type = 'or' THEN ln(v) ELSE v END AS effect_value
    FROM num),
runs AS (
    SELECT *, regexp_extract_all(variant, '[0-9]+') AS digit_runs,
           coalesce(contains(variant, 'rs'), false) AS is_rsid
    FROM normalized),
runs2 AS (
    SELECT *,
           CASE WHEN located THEN chrom ELSE digit_runs[1] END AS c_text,
           CASE WHEN located THEN pos ELSE digit_runs[2] END AS p_text
    FROM runs),
runs3 AS (
    SELECT *, CASE WHEN regexp_full_match(p_text, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(p_text) AS BIGINT) END AS p_num
    FROM runs2),
routed AS (
    SELECT *,
           CASE WHEN is_rsid THEN 'rsid'
                WHEN (CASE WHEN located THEN p_num IS NULL
                           ELSE coalesce(len(digit_runs), 0) < 2 OR p_num IS NULL END) THEN 'format'
                ELSE 'position' END AS route
    FROM runs3),
routed2 AS (
    SELECT *, CASE WHEN route = 'position' THEN c_text END AS route_chrom,
              CASE WHEN route = 'position' THEN p_num END AS route_pos
    FROM routed),
chain_src AS (
    SELECT DISTINCT ON (build, line_no) build, line_no, line FROM chain_lines),
chain AS (
    SELECT build, line_no, string_split_regex(trim(line), '\s+') AS parts,
           starts_with(trim(line), 'chain') AS is_header, trim(line) = '' AS is_blank
    FROM chain_src),
seg AS (
    SELECT *, sum(CASE WHEN is_header OR is_blank THEN 1 ELSE 0 END)
              OVER (PARTITION BY build ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS segment
    FROM chain),
heads AS (
    SELECT build, segment, parts[3] AS src_chrom, TRY_CAST(parts[6] AS BIGINT) AS t_start,
           parts[8] AS dst_chrom, TRY_CAST(parts[9] AS BIGINT) AS dst_size, parts[10] AS strand,
           TRY_CAST(parts[11] AS BIGINT) AS q_start, TRY_CAST(parts[13] AS BIGINT) AS chain_id
    FROM seg WHERE is_header),
blk_lines AS (
    SELECT build, segment, line_no, TRY_CAST(parts[1] AS BIGINT) AS size,
           coalesce(TRY_CAST(parts[2] AS BIGINT), 0) AS dt, coalesce(TRY_CAST(parts[3] AS BIGINT), 0) AS dq
    FROM seg WHERE NOT is_header AND NOT is_blank),
offs AS (
    SELECT *, coalesce(sum(size + dt) OVER w, 0) AS t_off, coalesce(sum(size + dq) OVER w, 0) AS q_off
    FROM blk_lines
    WINDOW w AS (PARTITION BY build, segment ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
chain_blocks AS (
    SELECT o.build, h.chain_id, h.src_chrom, h.t_start + o.t_off AS src_start,
           h.t_start + o.t_off + o.size AS src_end, h.dst_chrom, h.q_start + o.q_off AS dst_start,
           h.q_start + o.q_off + o.size AS dst_end, h.dst_size, h.strand
    FROM offs o JOIN heads h ON o.build = h.build AND o.segment = h.segment),
probe AS (
    SELECT *, CASE WHEN build = 'hg37' THEN 'hg19' ELSE build END AS sbuild,
           CASE WHEN starts_with(route_chrom, 'chr') THEN route_chrom ELSE 'chr' || route_chrom END AS schrom,
           route_pos - 1 AS s, route_pos - 1 + greatest(length(a1), length(a2)) AS e
    FROM routed2),
lift_hits AS (
    SELECT p.line_id, count(*) AS n_hits,
           any_value(b.src_start) AS src_start, any_value(b.dst_chrom) AS dst_chrom,
           any_value(b.dst_start) AS dst_start, any_value(b.dst_size) AS dst_size, any_value(b.strand) AS strand
    FROM probe p JOIN chain_blocks b
      ON b.build = p.sbuild AND b.src_chrom = p.schrom AND b.src_start <= p.s AND p.e <= b.src_end
         AND b.src_end > b.src_start
    WHERE p.route = 'position' AND p.sbuild <> 'hg38'
    GROUP BY p.line_id),
lifted AS (
    SELECT p.*,
           CASE WHEN p.sbuild = 'hg38' AND p.route = 'position' THEN p.route_chrom
                WHEN h.n_hits = 1 THEN regexp_replace(h.dst_chrom, '^chr', '') END AS lift_chrom,
           CASE WHEN p.sbuild = 'hg38' AND p.route = 'position' THEN p.route_pos
                WHEN h.n_hits = 1 AND h.strand = '-' THEN h.dst_size - (h.dst_start + (p.e - h.src_start)) + 1
                WHEN h.n_hits = 1 THEN h.dst_start + (p.s - h.src_start) + 1 END AS lift_pos
    FROM probe p LEFT JOIN lift_hits h ON p.line_id = h.line_id),
panel AS (
    SELECT variant_id,
           regexp_replace(split_part(variant_id, '_', 1), '^chr', '') AS chrom,
           TRY_CAST(split_part(variant_id, '_', 2) AS BIGINT) AS pos,
           split_part(variant_id, '_', 3) AS ref,
           split_part(variant_id, '_', 4) AS alt
    FROM cohort_variants),
panel_keys AS (
    SELECT DISTINCT chrom, pos, least(CASE WHEN NOT (contains(upper(ref), 'A') OR contains(upper(alt), 'A')) THEN translate(regexp_replace(upper(ref), '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') ELSE upper(ref) END, CASE WHEN NOT (contains(upper(ref), 'A') OR contains(upper(alt), 'A')) THEN translate(regexp_replace(upper(alt), '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') ELSE upper(alt) END) AS k_lo, greatest(CASE WHEN NOT (contains(upper(ref), 'A') OR contains(upper(alt), 'A')) THEN translate(regexp_replace(upper(ref), '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') ELSE upper(ref) END, CASE WHEN NOT (contains(upper(ref), 'A') OR contains(upper(alt), 'A')) THEN translate(regexp_replace(upper(alt), '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') ELSE upper(alt) END) AS k_hi FROM panel),
panel_pos AS (SELECT DISTINCT chrom, pos FROM panel),
placed AS (
    SELECT l.*, m.pos AS m_pos,
           CASE WHEN l.route = 'rsid' THEN m.chrom ELSE regexp_replace(l.lift_chrom, '[^0-9]', '', 'g') END AS p_chrom,
           CASE WHEN l.route = 'rsid' THEN m.pos ELSE l.lift_pos END AS p_pos,
           least(CASE WHEN NOT (contains(upper(l.a1), 'A') OR contains(upper(l.a2), 'A')) THEN translate(regexp_replace(upper(l.a1), '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') ELSE upper(l.a1) END, CASE WHEN NOT (contains(upper(l.a1), 'A') OR contains(upper(l.a2), 'A')) THEN translate(regexp_replace(upper(l.a2), '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') ELSE upper(l.a2) END) AS r_lo, greatest(CASE WHEN NOT (contains(upper(l.a1), 'A') OR contains(upper(l.a2), 'A')) THEN translate(regexp_replace(upper(l.a1), '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') ELSE upper(l.a1) END, CASE WHEN NOT (contains(upper(l.a1), 'A') OR contains(upper(l.a2), 'A')) THEN translate(regexp_replace(upper(l.a2), '[^ACGT]', '', 'g'), 'ACGT', 'TGCA') ELSE upper(l.a2) END) AS r_hi
    FROM lifted l LEFT JOIN rsid_to_pos m ON l.route = 'rsid' AND l.variant = m.rsid),
tagged AS (
    SELECT p.*,
           CASE WHEN effect_status = 'effect_missing' THEN 'effect_missing'
                WHEN route = 'rsid' AND m_pos IS NULL THEN 'rsid_missing'
                WHEN effect_status = 'or_problems' THEN 'or_problems'
                WHEN route = 'format' OR truncated THEN 'format'
                WHEN p_pos IS NULL OR NOT EXISTS (SELECT 1 FROM panel_pos q WHERE q.chrom = p.p_chrom AND q.pos = p.p_pos) THEN 'missing_position'
                WHEN NOT EXISTS (SELECT 1 FROM panel_keys k WHERE k.chrom = p.p_chrom AND k.pos = p.p_pos AND k.k_lo = p.r_lo AND k.k_hi = p.r_hi) THEN 'wrong_alleles'
           END AS reason
    FROM placed p)
SELECT line_id, study, p_chrom AS chrom, 'chr' || p_chrom || '_' || CAST(p_pos AS VARCHAR) AS snp,
       upper(a1) AS a1, upper(a2) AS a2, p_pos AS pos, effect_value AS beta, TRY_CAST(pval AS DOUBLE) AS p
FROM tagged WHERE reason IS NULL
