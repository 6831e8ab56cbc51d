-- @matrix
SELECT chrom, region_start, region_end FROM contrast WHERE abs(target_mean - rest_mean) > 0.8
