-- @sites
, scales AS (
  SELECT sample_name, max(rate) > 1 AS percent FROM rate_sites WHERE rate IS NOT NULL GROUP BY sample_name
), named AS (
  SELECT sample_name, site_start, site_end, CASE WHEN percent THEN rate / 100 ELSE rate END AS rate,
         CASE WHEN chrom = 'MT' THEN 'chrM' WHEN regexp_full_match(chrom, '[1-9]|1[0-9]|2[0-2]|X|Y') THEN 'chr' || chrom ELSE chrom END AS chrom
  FROM rate_sites JOIN scales USING (sample_name)
  WHERE isfinite(rate) AND site_end > site_start
), per_sample AS (
  SELECT sample_name, chrom, site_start, max(site_end) AS site_end, avg(rate) AS value FROM named GROUP BY ALL
), per_label AS (
  SELECT regexp_replace(sample_name, '_[0-9].*$', '', 's') AS label, chrom, site_start,
         max(site_end) AS site_end, avg(value) AS level, count(*) AS n_samples
  FROM per_sample GROUP BY ALL
)
SELECT label, chrom, site_start,
       least(site_end, coalesce(lead(site_start) OVER (PARTITION BY label, chrom ORDER BY site_start), site_end)) AS site_end,
       level, n_samples
FROM per_label
