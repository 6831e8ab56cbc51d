-- @sites
-- @levels
SELECT * FROM rate_levels
