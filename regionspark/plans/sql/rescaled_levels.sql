-- @sites
-- @levels
, scales AS (
  SELECT sample_name, CASE WHEN max(rate) > 1 THEN 'percent' ELSE 'fraction' END AS scale
  FROM rate_sites WHERE rate IS NOT NULL GROUP BY sample_name
)
SELECT l.sample_name, l.chrom, l.region_start, l.region_end,
       CASE WHEN coalesce(s.scale, 'fraction') = 'percent' THEN l.level / 100.0 ELSE l.level END AS level,
       coalesce(s.scale, 'fraction') AS scale
FROM rate_levels l LEFT JOIN scales s USING (sample_name)
