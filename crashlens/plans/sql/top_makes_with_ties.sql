-- The five makes with most unit rows, ties kept.
WITH du AS (SELECT DISTINCT * FROM units),
m AS (SELECT veh_make_id AS make, count(*) AS unit_count FROM du GROUP BY veh_make_id)
SELECT * FROM (SELECT make, unit_count, rank() OVER (ORDER BY unit_count DESC) AS rank FROM m) WHERE rank <= 5
