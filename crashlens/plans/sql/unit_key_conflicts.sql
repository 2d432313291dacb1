-- Unit keys with two or more distinct units rows.
WITH du AS (SELECT DISTINCT * FROM units)
SELECT crash_id, unit_nbr, count(*) AS versions, count(DISTINCT vin) AS vins
FROM du GROUP BY crash_id, unit_nbr HAVING count(*) >= 2
