-- Distinct crashes with an UNLICENSED driver per licence state of the unit.
WITH un AS (SELECT DISTINCT crash_id, unit_nbr FROM restrictions WHERE drvr_lic_restric_id = 'UNLICENSED'),
m AS (SELECT DISTINCT u.veh_lic_state_id AS state, u.crash_id
      FROM units u JOIN un ON u.crash_id = un.crash_id AND u.unit_nbr = un.unit_nbr)
SELECT state, count(*) AS crash_count FROM m GROUP BY state
