-- @levelfiles
SELECT * FROM level_rows
