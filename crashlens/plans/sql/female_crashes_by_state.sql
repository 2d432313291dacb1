-- Every licence state ranked by crashes involving a woman.
WITH f AS (SELECT DISTINCT crash_id FROM persons
           WHERE prsn_gndr_id = 'FEMALE' AND crash_id IS NOT NULL),
cs AS (SELECT DISTINCT crash_id, veh_lic_state_id AS state FROM units),
c AS (SELECT state, count(*) AS crash_count FROM cs
      WHERE crash_id IN (SELECT crash_id FROM f) GROUP BY state)
SELECT state, crash_count, rank() OVER (ORDER BY crash_count DESC) AS rank FROM c
