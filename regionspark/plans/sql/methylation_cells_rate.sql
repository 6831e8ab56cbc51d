-- @sites
-- @levels
, level_samples AS (SELECT DISTINCT sample_name FROM rate_levels)
SELECT k.chrom, k.region_start, k.region_end, s.sample_name, l.level
FROM region_keys k CROSS JOIN level_samples s
LEFT JOIN rate_levels l ON l.sample_name = s.sample_name AND l.chrom = k.chrom
  AND l.region_start = k.region_start AND l.region_end = k.region_end
