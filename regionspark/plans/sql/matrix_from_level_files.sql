-- @levelfiles
, kept AS (SELECT DISTINCT sample_name FROM level_rows),
cell_levels AS (
  SELECT sample_name, chrom, region_start, region_end, max(CASE WHEN isnan(level) THEN NULL ELSE level END) AS level
  FROM level_rows GROUP BY ALL
)
SELECT k.chrom, k.region_start, k.region_end, s.sample_name, c.level
FROM level_region_keys k CROSS JOIN kept s
LEFT JOIN cell_levels c ON c.sample_name = s.sample_name AND c.chrom = k.chrom
  AND c.region_start = k.region_start AND c.region_end = k.region_end
