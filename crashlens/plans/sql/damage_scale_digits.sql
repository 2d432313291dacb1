-- Leftmost run of digits 5 to 9 in both damage levels.
WITH du AS (SELECT DISTINCT * FROM units)
SELECT crash_id, unit_nbr, veh_dmag_scl_1_id, veh_dmag_scl_2_id,
       regexp_extract(veh_dmag_scl_1_id, '[5-9]+', 0) AS dmag_1_digits,
       regexp_extract(veh_dmag_scl_2_id, '[5-9]+', 0) AS dmag_2_digits
FROM du
