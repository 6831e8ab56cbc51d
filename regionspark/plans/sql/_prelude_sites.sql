WITH sheet_rows AS (
  SELECT DISTINCT sample_name, bedgraph_file_path, submitted_at FROM sample_sheet
), current_samples AS (
  SELECT sample_name, bedgraph_file_path FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_name ORDER BY submitted_at DESC, bedgraph_file_path DESC) AS rn
    FROM sheet_rows) WHERE rn = 1
), sample_lines AS (
  SELECT c.sample_name, l.file_path, l.line_no, l.line,
         list_transform(string_split(l.line, chr(9)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f,
         regexp_replace(l.line, '^\s+|\s+$', '', 'g') AS t
  FROM bedgraph_lines l JOIN current_samples c ON l.file_path = c.bedgraph_file_path
), classified AS (
  SELECT *,
         (t = '' OR starts_with(t, 'track') OR starts_with(t, 'browser') OR starts_with(t, '#')) AS hdr,
         CASE WHEN regexp_matches(f[2], '^[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END AS s,
         CASE WHEN regexp_matches(f[3], '^[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS e,
         f[4] AS v,
         regexp_matches(coalesce(f[4], 'x'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS v_num,
         coalesce(f[4] IN ('', 'NA', 'NaN', 'nan'), false) AS v_na
  FROM sample_lines
), rate_sites AS (
  SELECT sample_name, line_no, f[1] AS chrom, s AS site_start, e AS site_end,
         CASE WHEN v_num THEN TRY_CAST(v AS DOUBLE) END AS rate
  FROM classified
  WHERE NOT hdr AND len(f) >= 4 AND s IS NOT NULL AND e IS NOT NULL AND e >= s AND (v_num OR v_na)
), region_keys AS (
  SELECT DISTINCT chrom, region_start, region_end FROM dmr_regions WHERE region_end >= region_start
)
