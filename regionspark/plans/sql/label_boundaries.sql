-- @matrix
, rows_ AS (SELECT sample_name, label, row_number() OVER (ORDER BY label, sample_name) - 1 AS row_pos
            FROM (SELECT DISTINCT sample_name, label FROM prepared))
SELECT row_pos, label FROM (SELECT *, lag(label) OVER (ORDER BY row_pos) AS prev FROM rows_)
WHERE prev IS NOT NULL AND prev <> label
