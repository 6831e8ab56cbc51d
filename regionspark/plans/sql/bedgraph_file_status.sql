-- @sites
, counts AS (
  SELECT sample_name, count(*) AS n_lines, count(*) FILTER (WHERE hdr) AS n_header,
         count(*) FILTER (WHERE NOT hdr AND len(f) >= 4 AND s IS NOT NULL AND e IS NOT NULL AND e >= s AND (v_num OR v_na)) AS n_sites
  FROM classified GROUP BY sample_name
)
SELECT c.sample_name, c.bedgraph_file_path,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_header, 0) AS n_header, coalesce(n_sites, 0) AS n_sites,
       coalesce(n_lines, 0) - coalesce(n_header, 0) - coalesce(n_sites, 0) AS n_rejected,
       CASE WHEN coalesce(n_lines, 0) = 0 THEN 'missing' WHEN coalesce(n_sites, 0) = 0 THEN 'no_sites' ELSE 'ok' END AS status
FROM current_samples c LEFT JOIN counts USING (sample_name)
