-- @matrix
SELECT chrom, region_start, region_end, n_target, n_missing, n_missing / n_target AS missing_fraction,
       n_missing / n_target <= 0.1 AS kept
FROM missingness
