-- Units with a charge naming speeding.
WITH du AS (SELECT DISTINCT * FROM units)
SELECT crash_id, unit_nbr, veh_make_id, veh_lic_state_id FROM du u
WHERE EXISTS (SELECT 1 FROM charges c
              WHERE c.crash_id = u.crash_id AND c.unit_nbr = u.unit_nbr AND contains(c.charge, 'SPEED'))
