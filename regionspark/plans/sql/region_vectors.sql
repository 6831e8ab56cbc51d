-- @matrix
, rows_ AS (SELECT sample_name, row_number() OVER (ORDER BY label, sample_name) - 1 AS row_pos
            FROM (SELECT DISTINCT sample_name, label FROM prepared)),
vecs AS (
  SELECT p.chrom, p.region_start, p.region_end, list(coalesce(p.level, 0.0) ORDER BY r.row_pos) AS vec
  FROM prepared p JOIN rows_ r USING (sample_name) GROUP BY p.chrom, p.region_start, p.region_end
)
SELECT chrom, region_start, region_end, row_number() OVER (ORDER BY chrom, region_start, region_end) - 1 AS leaf_id, vec FROM vecs
