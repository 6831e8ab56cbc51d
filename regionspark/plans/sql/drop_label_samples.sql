-- @matrix
SELECT DISTINCT sample_name, label FROM cells WHERE NOT regexp_matches(label, 'fetal')
