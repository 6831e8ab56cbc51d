-- @levelfiles
SELECT s.sample_name, s.bedgraph_file_path,
       CASE WHEN EXISTS (SELECT 1 FROM level_lines l WHERE l.file_path = s.bedgraph_file_path) THEN 'no_levels' ELSE 'missing' END AS reason
FROM manifest_samples s
WHERE s.sample_name NOT IN (SELECT sample_name FROM level_rows)
