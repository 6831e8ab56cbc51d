-- @matrix
SELECT chrom, region_start, region_end, sample_name, level IS NULL AS is_missing,
       CASE WHEN level IS NULL THEN '#808080' ELSE
         '#' || upper(printf('%02x%02x%02x', i, CAST(round(215.0 * i / 255.0) AS INTEGER), 255 - i)) END AS color
FROM (SELECT *, CAST(least(255, greatest(0, floor(level * 256))) AS INTEGER) AS i FROM cells)
