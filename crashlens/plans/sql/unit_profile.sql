-- One row per unit key: versions, car, persons, licence, charges, speeding.
WITH du AS (SELECT DISTINCT * FROM units),
u AS (SELECT crash_id, unit_nbr, count(*) AS versions,
             coalesce(bool_or(contains(veh_body_styl_id, 'CAR')), false) AS is_car
      FROM du WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL GROUP BY crash_id, unit_nbr),
p AS (SELECT crash_id, unit_nbr, count(*) AS person_rows FROM persons GROUP BY crash_id, unit_nbr),
r AS (SELECT crash_id, unit_nbr,
             bool_or(drvr_lic_restric_id IS NOT NULL AND drvr_lic_restric_id <> 'UNLICENSED') AS licensed
      FROM restrictions GROUP BY crash_id, unit_nbr),
c AS (SELECT crash_id, unit_nbr, count(*) AS charge_rows,
             coalesce(bool_or(contains(charge, 'SPEED')), false) AS speeding
      FROM charges GROUP BY crash_id, unit_nbr)
SELECT u.crash_id, u.unit_nbr, u.versions, u.is_car,
       coalesce(p.person_rows, 0) AS person_rows, coalesce(r.licensed, false) AS licensed,
       coalesce(c.charge_rows, 0) AS charge_rows, coalesce(c.speeding, false) AS speeding
FROM u
LEFT JOIN p ON u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr
LEFT JOIN r ON u.crash_id = r.crash_id AND u.unit_nbr = r.unit_nbr
LEFT JOIN c ON u.crash_id = c.crash_id AND u.unit_nbr = c.unit_nbr
