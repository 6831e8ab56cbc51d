SELECT sample_name, bedgraph_file_path, submitted_at,
       row_number() OVER (PARTITION BY sample_name ORDER BY submitted_at DESC, bedgraph_file_path DESC) = 1 AS is_current
FROM (SELECT DISTINCT sample_name, bedgraph_file_path, submitted_at FROM sample_sheet)
