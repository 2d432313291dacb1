-- Killed persons joined to their units, per body style.
WITH du AS (SELECT DISTINCT * FROM units),
j AS (SELECT u.veh_body_styl_id AS body_style, u.crash_id
      FROM persons p JOIN du u ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
      WHERE p.prsn_injry_sev_id = 'KILLED')
SELECT body_style, count(*) AS killed_count, count(DISTINCT crash_id) AS crash_count FROM j GROUP BY body_style
