-- @matrix
SELECT sample_name, label, row_number() OVER (ORDER BY label, sample_name) - 1 AS row_pos
FROM (SELECT DISTINCT sample_name, label FROM prepared)
