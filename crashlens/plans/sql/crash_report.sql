-- Result rows the report writes for each of the eight standard analyses.
SELECT 'fatal_crashes_by_gender' AS analysis, count(*) AS row_count FROM (
SELECT count(*) AS crash_count
FROM (SELECT DISTINCT crash_id FROM persons
      WHERE prsn_injry_sev_id = 'KILLED' AND prsn_gndr_id = 'MALE')
)
UNION ALL
SELECT 'units_by_body_style' AS analysis, count(*) AS row_count FROM (
WITH du AS (SELECT DISTINCT * FROM units)
SELECT count(*) AS unit_count FROM du WHERE veh_body_styl_id IN ('MOTORCYCLE')
)
UNION ALL
SELECT 'top_state_by_gender' AS analysis, count(*) AS row_count FROM (
WITH f AS (SELECT DISTINCT crash_id FROM persons
           WHERE prsn_gndr_id = 'FEMALE' AND crash_id IS NOT NULL),
cs AS (SELECT DISTINCT crash_id, veh_lic_state_id AS state FROM units),
c AS (SELECT state, count(*) AS crash_count FROM cs
      WHERE crash_id IN (SELECT crash_id FROM f) GROUP BY state)
SELECT state, crash_count FROM c ORDER BY crash_count DESC, state ASC NULLS LAST LIMIT 1
)
UNION ALL
SELECT 'makes_by_casualties' AS analysis, count(*) AS row_count FROM (
WITH du AS (SELECT DISTINCT * FROM units),
m AS (SELECT veh_make_id AS make,
             CAST(sum(TRY_CAST(trunc(TRY_CAST(tot_injry_cnt AS DOUBLE) + TRY_CAST(death_cnt AS DOUBLE)) AS INTEGER)) AS BIGINT) AS casualties
      FROM du WHERE veh_make_id IS NOT NULL AND veh_make_id <> 'NA' GROUP BY veh_make_id),
r AS (SELECT make, casualties, rank() OVER (ORDER BY casualties DESC NULLS LAST) AS rank FROM m)
SELECT make, casualties, rank FROM r WHERE rank BETWEEN 5 AND 15
)
UNION ALL
SELECT 'top_ethnicity_by_body_style' AS analysis, count(*) AS row_count FROM (
WITH du AS (SELECT DISTINCT * FROM units),
j AS (SELECT u.veh_body_styl_id AS body_style, p.prsn_ethnicity_id AS ethnicity
      FROM du u LEFT JOIN persons p ON u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr),
g AS (SELECT body_style, ethnicity, count(ethnicity) AS person_count FROM j GROUP BY body_style, ethnicity),
r AS (SELECT *, rank() OVER (PARTITION BY body_style ORDER BY person_count DESC) AS rank FROM g)
SELECT body_style, ethnicity, person_count, rank FROM r WHERE rank = 1
)
UNION ALL
SELECT 'top_alcohol_zips' AS analysis, count(*) AS row_count FROM (
WITH du AS (SELECT DISTINCT * FROM units),
j AS (SELECT p.drvr_zip AS zip
      FROM persons p JOIN du u ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
      WHERE p.prsn_alc_rslt_id = 'Positive' AND p.drvr_zip IS NOT NULL
        AND contains(u.veh_body_styl_id, 'CAR')),
g AS (SELECT zip, count(*) AS involvement_count FROM j GROUP BY zip),
r AS (SELECT zip, involvement_count, rank() OVER (ORDER BY involvement_count DESC) AS rank FROM g)
SELECT * FROM r WHERE rank <= 5
)
UNION ALL
SELECT 'insured_damage_no_property' AS analysis, count(*) AS row_count FROM (
WITH q AS (SELECT crash_id, veh_lic_state_id AS state FROM units
      WHERE contains(veh_body_styl_id, 'CAR')
        AND fin_resp_type_id IS NOT NULL AND fin_resp_type_id <> 'NA'
        AND (regexp_matches(veh_dmag_scl_1_id, '[5-9]') OR regexp_matches(veh_dmag_scl_2_id, '[5-9]'))),
a AS (SELECT * FROM q WHERE NOT EXISTS (SELECT 1 FROM damages d WHERE d.crash_id = q.crash_id))
SELECT count(*) AS crash_count FROM (SELECT DISTINCT crash_id FROM a)
)
UNION ALL
SELECT 'top_speeding_makes' AS analysis, count(*) AS row_count FROM (
WITH lic AS (SELECT DISTINCT crash_id, unit_nbr FROM restrictions
        WHERE drvr_lic_restric_id IS NOT NULL AND drvr_lic_restric_id <> 'UNLICENSED'
          AND crash_id IS NOT NULL AND unit_nbr IS NOT NULL),
spd AS (SELECT DISTINCT crash_id, unit_nbr FROM charges
        WHERE contains(charge, 'SPEED') AND crash_id IS NOT NULL AND unit_nbr IS NOT NULL),
colors AS (SELECT color, unit_count, rank FROM (
      SELECT color, unit_count, rank() OVER (ORDER BY unit_count DESC) AS rank
      FROM (SELECT color, count(*) AS unit_count
            FROM (SELECT DISTINCT veh_color_id AS color, crash_id, unit_nbr FROM units
                  WHERE veh_color_id IS NOT NULL AND veh_color_id <> 'NA')
            GROUP BY color)) WHERE rank <= 10),
states AS (SELECT state, unit_count, rank FROM (
      SELECT state, unit_count, rank() OVER (ORDER BY unit_count DESC) AS rank
      FROM (SELECT state, count(*) AS unit_count
            FROM (SELECT DISTINCT veh_lic_state_id AS state, crash_id, unit_nbr FROM units
                  WHERE veh_lic_state_id IS NOT NULL AND veh_lic_state_id <> 'NA')
            GROUP BY state)) WHERE rank <= 25),
cars AS (SELECT DISTINCT crash_id, unit_nbr, veh_make_id AS make FROM units
         WHERE contains(veh_body_styl_id, 'CAR')
           AND veh_color_id IN (SELECT color FROM colors)
           AND veh_lic_state_id IN (SELECT state FROM states)),
e AS (SELECT c.make FROM cars c
      JOIN lic l ON c.crash_id = l.crash_id AND c.unit_nbr = l.unit_nbr
      JOIN spd s ON c.crash_id = s.crash_id AND c.unit_nbr = s.unit_nbr),
g AS (SELECT make, count(*) AS unit_count FROM e GROUP BY make),
r AS (SELECT make, unit_count, rank() OVER (ORDER BY unit_count DESC) AS rank FROM g)
SELECT * FROM r WHERE rank <= 5
)
