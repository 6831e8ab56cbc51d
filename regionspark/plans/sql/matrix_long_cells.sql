-- @matrix
SELECT chrom, region_start, region_end, sample_name, label, level FROM cells
