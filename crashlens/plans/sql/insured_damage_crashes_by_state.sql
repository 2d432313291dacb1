-- The crashes of insured_damage_no_property per licence state of their cars.
WITH q AS (SELECT crash_id, veh_lic_state_id AS state FROM units
      WHERE contains(veh_body_styl_id, 'CAR')
        AND fin_resp_type_id IS NOT NULL AND fin_resp_type_id <> 'NA'
        AND (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]'))),
a AS (SELECT * FROM q WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.crash_id = q.crash_id))
SELECT state, count(*) AS crash_count FROM (SELECT DISTINCT state, crash_id FROM a) GROUP BY state
