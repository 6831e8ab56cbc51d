, site_bounds AS (
  SELECT *, CASE WHEN site_end = site_start THEN greatest(site_start - 1, 0) ELSE site_start END AS lo,
            CASE WHEN site_end = site_start THEN site_end + 1 ELSE site_end END AS hi
  FROM rate_sites
), region_bounds AS (
  SELECT *, CASE WHEN region_end = region_start THEN greatest(region_start - 1, 0) ELSE region_start END AS rlo,
            CASE WHEN region_end = region_start THEN region_end + 1 ELSE region_end END AS rhi
  FROM region_keys
), site_region_pairs AS (
  SELECT s.sample_name, s.line_no, s.rate, r.chrom, r.region_start, r.region_end
  FROM site_bounds s JOIN region_bounds r ON s.chrom = r.chrom AND s.lo < r.rhi AND r.rlo < s.hi
), rate_levels AS (
  SELECT sample_name, chrom, region_start, region_end, avg(rate) AS level
  FROM site_region_pairs GROUP BY sample_name, chrom, region_start, region_end
)
