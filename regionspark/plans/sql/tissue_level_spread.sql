-- @matrix
SELECT chrom, region_start, region_end, label, count(*) AS n_samples, count(level) AS n_values,
       min(level) AS min_level, max(level) AS max_level, avg(level) AS mean_level, stddev_samp(level) AS sd_level
FROM cells GROUP BY chrom, region_start, region_end, label
