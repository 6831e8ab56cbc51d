SELECT DISTINCT chrom, region_start, region_end,
       chrom || '-' || CAST(region_start AS VARCHAR) || '-' || CAST(region_end AS VARCHAR) AS region_id
FROM tissue_matrix
