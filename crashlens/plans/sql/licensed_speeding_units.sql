-- Unit keys with a licensed restriction and a speeding charge.
WITH lic AS (SELECT DISTINCT crash_id, unit_nbr FROM restrictions
        WHERE drvr_lic_restric_id IS NOT NULL AND drvr_lic_restric_id <> 'UNLICENSED'
          AND crash_id IS NOT NULL AND unit_nbr IS NOT NULL),
spd AS (SELECT DISTINCT crash_id, unit_nbr FROM charges
        WHERE contains(charge, 'SPEED') AND crash_id IS NOT NULL AND unit_nbr IS NOT NULL)
SELECT l.crash_id, l.unit_nbr FROM lic l
JOIN spd s ON l.crash_id = s.crash_id AND l.unit_nbr = s.unit_nbr
