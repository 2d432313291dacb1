-- De-duplicated unit rows per body style, ranked.
WITH du AS (SELECT DISTINCT * FROM units),
b AS (SELECT veh_body_styl_id AS body_style, count(*) AS unit_count FROM du GROUP BY veh_body_styl_id)
SELECT body_style, unit_count, rank() OVER (ORDER BY unit_count DESC) AS rank FROM b
