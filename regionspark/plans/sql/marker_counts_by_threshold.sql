-- @matrix
, thresholds AS (SELECT * FROM (VALUES (0.5), (0.6), (0.7), (0.8), (0.9)) t(threshold))
SELECT t.threshold,
       count(*) FILTER (WHERE abs(c.target_mean - c.rest_mean) > t.threshold) AS n_markers,
       count(*) FILTER (WHERE abs(c.target_mean - c.rest_mean) > t.threshold AND c.target_mean > c.rest_mean) AS n_hyper,
       count(*) FILTER (WHERE abs(c.target_mean - c.rest_mean) > t.threshold AND NOT (c.target_mean > c.rest_mean)) AS n_hypo
FROM thresholds t CROSS JOIN contrast c GROUP BY t.threshold
