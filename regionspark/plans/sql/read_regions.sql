SELECT chrom, region_start, region_end, count(*) AS n_listed
FROM dmr_regions WHERE region_end >= region_start
GROUP BY chrom, region_start, region_end
