-- @sites
, count_sites AS (
  SELECT sample_name, line_no, f[1] AS chrom, s AS site_start, e AS site_end,
         CASE WHEN regexp_matches(f[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[5] AS DOUBLE) END AS meth,
         CASE WHEN regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f[6] AS DOUBLE) END AS unmeth
  FROM classified
  WHERE NOT hdr AND len(f) >= 6 AND s IS NOT NULL AND e IS NOT NULL AND e >= s
    AND (regexp_matches(f[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR f[5] IN ('', 'NA', 'NaN', 'nan'))
    AND (regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR f[6] IN ('', 'NA', 'NaN', 'nan'))
), bounds AS (
  SELECT *, CASE WHEN site_end = site_start THEN greatest(site_start - 1, 0) ELSE site_start END AS lo,
            CASE WHEN site_end = site_start THEN site_end + 1 ELSE site_end END AS hi
  FROM count_sites
), rb AS (
  SELECT *, CASE WHEN region_end = region_start THEN greatest(region_start - 1, 0) ELSE region_start END AS rlo,
            CASE WHEN region_end = region_start THEN region_end + 1 ELSE region_end END AS rhi
  FROM region_keys
), sums AS (
  SELECT s.sample_name, r.chrom, r.region_start, r.region_end,
         sum(coalesce(s.meth, 0)) AS m, sum(coalesce(s.unmeth, 0)) AS u
  FROM bounds s JOIN rb r ON s.chrom = r.chrom AND s.lo < r.rhi AND r.rlo < s.hi
  GROUP BY ALL
)
SELECT sample_name, chrom, region_start, region_end, CASE WHEN m + u > 0 THEN m / (m + u) ELSE 0.0 END AS level FROM sums
