WITH wide_cells AS (
  SELECT * FROM tissue_matrix
  UNPIVOT INCLUDE NULLS (raw_level FOR sample_name IN (COLUMNS(* EXCLUDE (chrom, region_start, region_end))))
), cells AS (
  SELECT chrom, region_start, region_end, sample_name,
         CASE WHEN regexp_matches(sample_name, '_[0-9]') THEN regexp_extract(sample_name, '^(.*?)_[0-9]', 1) ELSE sample_name END AS label,
         max(CASE WHEN isnan(raw_level) THEN NULL ELSE raw_level END) AS level
  FROM wide_cells GROUP BY chrom, region_start, region_end, sample_name
), autosomal AS (
  SELECT * FROM cells WHERE chrom IN ('chr1','chr2','chr3','chr4','chr5','chr6','chr7','chr8','chr9','chr10','chr11',
    'chr12','chr13','chr14','chr15','chr16','chr17','chr18','chr19','chr20','chr21','chr22')
), missingness AS (
  SELECT chrom, region_start, region_end, count(*) AS n_target, count(*) FILTER (WHERE level IS NULL) AS n_missing
  FROM autosomal WHERE label = 'placenta' GROUP BY chrom, region_start, region_end
), prepared AS (
  SELECT a.* FROM autosomal a JOIN missingness m USING (chrom, region_start, region_end)
  WHERE m.n_missing / m.n_target <= 0.1 AND NOT regexp_matches(a.label, 'fetal')
), contrast AS (
  SELECT chrom, region_start, region_end,
         avg(level) FILTER (WHERE label = 'placenta') AS target_mean,
         avg(level) FILTER (WHERE label <> 'placenta') AS rest_mean
  FROM prepared GROUP BY chrom, region_start, region_end
)
