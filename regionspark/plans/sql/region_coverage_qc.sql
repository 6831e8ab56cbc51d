-- @sites
-- @levels
, per_level AS (
  SELECT sample_name, chrom, region_start, region_end, avg(rate) AS level, count(*) AS n_lines
  FROM site_region_pairs GROUP BY ALL
), agg AS (
  SELECT chrom, region_start, region_end, sum(n_lines) AS n_site_lines, count(*) AS n_samples,
         count(level) AS n_samples_with_level,
         count(level) FILTER (WHERE (CASE WHEN regexp_matches(sample_name, '_[0-9]') THEN regexp_extract(sample_name, '^(.*?)_[0-9]', 1) ELSE sample_name END) = 'placenta') AS n_target_with_level
  FROM per_level GROUP BY ALL
)
SELECT k.chrom, k.region_start, k.region_end,
       coalesce(n_site_lines, 0) AS n_site_lines, coalesce(n_samples, 0) AS n_samples,
       coalesce(n_samples_with_level, 0) AS n_samples_with_level, coalesce(n_target_with_level, 0) AS n_target_with_level
FROM region_keys k LEFT JOIN agg USING (chrom, region_start, region_end)
