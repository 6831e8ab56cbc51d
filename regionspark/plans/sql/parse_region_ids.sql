WITH ids AS (
  SELECT DISTINCT chrom || '-' || CAST(region_start AS VARCHAR) || '-' || CAST(region_end AS VARCHAR) AS region_id
  FROM dmr_regions WHERE region_end >= region_start
)
SELECT region_id, regexp_extract(region_id, '^(.*)-([0-9]+)-([0-9]+)$', 1) AS chrom,
       CAST(regexp_extract(region_id, '^(.*)-([0-9]+)-([0-9]+)$', 2) AS BIGINT) AS region_start,
       CAST(regexp_extract(region_id, '^(.*)-([0-9]+)-([0-9]+)$', 3) AS BIGINT) AS region_end
FROM ids
