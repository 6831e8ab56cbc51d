-- @sites
SELECT sample_name, count(*) AS n_rates, min(rate) AS min_rate, max(rate) AS max_rate,
       CASE WHEN max(rate) > 1 THEN 'percent' ELSE 'fraction' END AS scale,
       count(*) FILTER (WHERE rate < 0 OR rate > 100) AS n_out_of_range
FROM rate_sites WHERE rate IS NOT NULL GROUP BY sample_name
