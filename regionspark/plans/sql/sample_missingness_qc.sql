-- @matrix
SELECT sample_name, label, count(*) AS n_regions, count(*) FILTER (WHERE level IS NULL) AS n_missing,
       count(*) FILTER (WHERE level IS NULL) / count(*) AS missing_fraction, label = 'placenta' AS is_target
FROM autosomal GROUP BY sample_name, label
