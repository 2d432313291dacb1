-- Makes ranked within each body style by unit rows.
WITH du AS (SELECT DISTINCT * FROM units),
b AS (SELECT veh_body_styl_id AS body_style, veh_make_id AS make, count(*) AS unit_count
      FROM du GROUP BY veh_body_styl_id, veh_make_id),
r AS (SELECT *, rank() OVER (PARTITION BY body_style ORDER BY unit_count DESC) AS rank FROM b)
SELECT body_style, make, unit_count, rank FROM r
