-- Units left-joined to the persons rows of their unit key.
WITH du AS (SELECT DISTINCT * FROM units)
SELECT u.crash_id, u.unit_nbr, u.veh_body_styl_id, p.prsn_nbr, p.prsn_ethnicity_id
FROM du u LEFT JOIN persons p ON u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr
