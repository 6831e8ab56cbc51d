-- @levelfiles
SELECT sample_name, chrom, region_start, region_end, count(*) AS n_lines
FROM level_rows l
WHERE NOT EXISTS (SELECT 1 FROM level_region_keys k
                  WHERE k.chrom = l.chrom AND k.region_start = l.region_start AND k.region_end = l.region_end)
GROUP BY sample_name, chrom, region_start, region_end
