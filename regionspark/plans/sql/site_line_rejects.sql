-- @sites
SELECT sample_name, file_path, line_no, line,
       CASE WHEN len(f) < 4 THEN 'few_fields'
            WHEN s IS NULL OR e IS NULL THEN 'bad_coordinate'
            WHEN e < s THEN 'end_before_start'
            ELSE 'bad_value' END AS reason
FROM classified
WHERE NOT hdr AND NOT (len(f) >= 4 AND s IS NOT NULL AND e IS NOT NULL AND e >= s AND (v_num OR v_na))
