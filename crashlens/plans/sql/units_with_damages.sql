-- Units paired with each damages row of their crash.
WITH du AS (SELECT DISTINCT * FROM units)
SELECT u.crash_id, u.unit_nbr, u.veh_make_id, d.damaged_property
FROM du u JOIN damages d ON u.crash_id = d.crash_id
