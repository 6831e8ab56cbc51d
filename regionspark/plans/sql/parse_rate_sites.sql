-- @sites
SELECT * FROM rate_sites
