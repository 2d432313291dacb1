-- The top ethnicity per body style read back from CSV: every value as text, empty text as NULL.
SELECT NULLIF(body_style, '') AS body_style, NULLIF(ethnicity, '') AS ethnicity,
       CAST(person_count AS VARCHAR) AS person_count, CAST(rank AS VARCHAR) AS rank
FROM (WITH du AS (SELECT DISTINCT * FROM units),
j AS (SELECT u.veh_body_styl_id AS body_style, p.prsn_ethnicity_id AS ethnicity
      FROM du u LEFT JOIN persons p ON u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr),
g AS (SELECT body_style, ethnicity, count(ethnicity) AS person_count FROM j GROUP BY body_style, ethnicity),
r AS (SELECT *, rank() OVER (PARTITION BY body_style ORDER BY person_count DESC) AS rank FROM g)
SELECT body_style, ethnicity, person_count, rank FROM r WHERE rank = 1)
