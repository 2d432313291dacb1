-- One row per crash: units, casualties, persons, fatalities, damages, speeding charges.
WITH du AS (SELECT DISTINCT * FROM units),
u AS (SELECT crash_id, count(DISTINCT unit_nbr) AS unit_count,
             CAST(sum(TRY_CAST(trunc(TRY_CAST(tot_injry_cnt AS DOUBLE)) AS BIGINT)) AS BIGINT) AS injuries,
             CAST(sum(TRY_CAST(trunc(TRY_CAST(death_cnt AS DOUBLE)) AS BIGINT)) AS BIGINT) AS deaths
      FROM du WHERE crash_id IS NOT NULL GROUP BY crash_id),
p AS (SELECT crash_id, count(*) AS person_rows,
             count(*) FILTER (WHERE prsn_injry_sev_id = 'KILLED') AS killed_rows
      FROM persons GROUP BY crash_id),
d AS (SELECT crash_id, count(*) AS damage_rows FROM damages GROUP BY crash_id),
s AS (SELECT crash_id, count(*) AS speeding_charges FROM charges
      WHERE contains(charge, 'SPEED') GROUP BY crash_id)
SELECT u.crash_id, u.unit_count, u.injuries, u.deaths,
       coalesce(p.person_rows, 0) AS person_rows, coalesce(p.killed_rows, 0) AS killed_rows,
       coalesce(d.damage_rows, 0) AS damage_rows, coalesce(s.speeding_charges, 0) AS speeding_charges
FROM u
LEFT JOIN p ON u.crash_id = p.crash_id
LEFT JOIN d ON u.crash_id = d.crash_id
LEFT JOIN s ON u.crash_id = s.crash_id
