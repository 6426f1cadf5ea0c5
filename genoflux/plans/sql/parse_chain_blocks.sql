-- Aligned blocks of every chain.
WITH chain_src AS (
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
    FROM offs o JOIN heads h ON o.build = h.build AND o.segment = h.segment)
SELECT * FROM chain_blocks
