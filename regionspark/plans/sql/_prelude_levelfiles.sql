WITH manifest_samples AS (
  SELECT sample_name, max(bedgraph_file_path) AS bedgraph_file_path FROM level_manifest GROUP BY sample_name
), level_file_lines AS (
  SELECT s.sample_name, l.line_no,
         list_transform(string_split(l.line, chr(9)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f,
         regexp_replace(l.line, '^\s+|\s+$', '', 'g') AS t
  FROM level_lines l JOIN manifest_samples s ON l.file_path = s.bedgraph_file_path
), level_rows AS (
  SELECT sample_name, line_no, f[1] AS chrom, CAST(f[2] AS BIGINT) AS region_start, CAST(f[3] AS BIGINT) AS region_end,
         CASE WHEN regexp_matches(f[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[4] AS DOUBLE) END AS level
  FROM level_file_lines
  WHERE NOT (t = '' OR starts_with(t, 'track') OR starts_with(t, 'browser') OR starts_with(t, '#'))
    AND len(f) >= 4 AND regexp_matches(f[2], '^[0-9]+$') AND regexp_matches(f[3], '^[0-9]+$')
    AND (regexp_matches(f[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR f[4] IN ('', 'NA', 'NaN', 'nan'))
), level_region_keys AS (
  SELECT DISTINCT chrom, region_start, region_end FROM dmr_regions WHERE region_end >= region_start
)
