-- @matrix
, rows_ AS (SELECT sample_name, label, row_number() OVER (ORDER BY label, sample_name) - 1 AS row_pos
            FROM (SELECT DISTINCT sample_name, label FROM prepared))
SELECT label, min(row_pos) AS first_row, count(*) AS n_rows, min(row_pos) + count(*) / 2.0 - 0.5 AS anchor
FROM rows_ GROUP BY label
