-- Each crash with each distinct licence state among its units.
SELECT DISTINCT crash_id, veh_lic_state_id AS state FROM units
