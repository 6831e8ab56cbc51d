-- @sites
-- @levels
, per_sample_sites AS (SELECT sample_name, count(*) AS n_sites FROM rate_sites GROUP BY sample_name),
in_regions AS (SELECT sample_name, count(DISTINCT line_no) AS n_sites_in_regions FROM site_region_pairs GROUP BY sample_name),
covered AS (SELECT sample_name, count(*) AS n_regions_covered, count(level) AS n_regions_with_level FROM rate_levels GROUP BY sample_name)
SELECT c.sample_name,
       coalesce(n_sites, 0) AS n_sites, coalesce(n_sites_in_regions, 0) AS n_sites_in_regions,
       coalesce(n_regions_covered, 0) AS n_regions_covered, coalesce(n_regions_with_level, 0) AS n_regions_with_level
FROM current_samples c
LEFT JOIN per_sample_sites USING (sample_name) LEFT JOIN in_regions USING (sample_name) LEFT JOIN covered USING (sample_name)
