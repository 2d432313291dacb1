-- De-duplicated unit rows per make.
WITH du AS (SELECT DISTINCT * FROM units),
m AS (SELECT veh_make_id AS make, count(*) AS unit_count FROM du GROUP BY veh_make_id)
SELECT * FROM m
