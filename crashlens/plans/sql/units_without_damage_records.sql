-- Units whose crash has no damages row.
WITH du AS (SELECT DISTINCT * FROM units)
SELECT crash_id, unit_nbr, veh_body_styl_id, fin_resp_type_id FROM du u
WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.crash_id = u.crash_id)
