-- Every charge with its speeding flag.
SELECT crash_id, unit_nbr, charge, contains(charge, 'SPEED') AS is_speed FROM charges
