-- Distinct speeding unit keys per licence state, ranked.
WITH spd AS (SELECT DISTINCT crash_id, unit_nbr FROM charges WHERE contains(charge, 'SPEED')),
m AS (SELECT DISTINCT u.veh_lic_state_id AS state, u.crash_id, u.unit_nbr
      FROM units u JOIN spd s ON u.crash_id = s.crash_id AND u.unit_nbr = s.unit_nbr),
g AS (SELECT state, count(*) AS unit_count FROM m GROUP BY state)
SELECT state, unit_count, rank() OVER (ORDER BY unit_count DESC) AS rank FROM g
