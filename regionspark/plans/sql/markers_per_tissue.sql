-- @matrix
, kept AS (
  SELECT * FROM autosomal WHERE NOT regexp_matches(label, 'fetal')
), targets AS (
  SELECT DISTINCT label AS target FROM kept
), sides AS (
  SELECT target, chrom, region_start, region_end,
         count(*) FILTER (WHERE label = target AND level IS NULL) / count(*) FILTER (WHERE label = target) AS missing,
         avg(level) FILTER (WHERE label = target) AS target_mean,
         avg(level) FILTER (WHERE label <> target) AS rest_mean
  FROM kept CROSS JOIN targets GROUP BY target, chrom, region_start, region_end
)
SELECT target AS label, chrom, region_start, region_end, target_mean, rest_mean, abs(target_mean - rest_mean) AS diff,
       CASE WHEN target_mean > rest_mean THEN 'hyper' ELSE 'hypo' END AS direction
FROM sides WHERE missing <= 0.1 AND abs(target_mean - rest_mean) > 0.8
