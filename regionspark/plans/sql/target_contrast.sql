-- @matrix
SELECT chrom, region_start, region_end, target_mean, rest_mean, abs(target_mean - rest_mean) AS diff,
       coalesce(abs(target_mean - rest_mean) > 0.8, false) AS is_marker
FROM contrast
