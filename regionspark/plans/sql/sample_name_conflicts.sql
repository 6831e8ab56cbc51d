WITH names AS (SELECT sample_name, count(*) AS n_rows FROM sample_sheet GROUP BY sample_name),
lowered AS (SELECT *, lower(sample_name) AS low FROM names),
per_low AS (SELECT low, count(*) AS n_low FROM lowered GROUP BY low),
flags AS (
  SELECT l.sample_name, l.n_rows, p.n_low > 1 AS case_clash,
         l.sample_name <> regexp_replace(l.sample_name, '^\s+|\s+$', '', 'g') AS space_clash,
         l.low IN ('chr', 'chrom', 'start', 'end', 'region_start', 'region_end', 'label', 'sample_name') AS key_clash
  FROM lowered l JOIN per_low p USING (low)
)
SELECT * FROM flags WHERE n_rows > 1 OR case_clash OR space_clash OR key_clash
