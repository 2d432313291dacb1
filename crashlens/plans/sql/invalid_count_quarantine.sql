-- De-duplicated units whose injury or death count is not a plain whole number.
WITH du AS (SELECT DISTINCT * FROM units),
v AS (SELECT *, coalesce(regexp_full_match(tot_injry_cnt, '[0-9]+'), false) AS ok_i,
               coalesce(regexp_full_match(death_cnt, '[0-9]+'), false) AS ok_d FROM du)
SELECT crash_id, unit_nbr, tot_injry_cnt, death_cnt,
       CASE WHEN NOT ok_i AND NOT ok_d THEN 'both' WHEN NOT ok_i THEN 'tot_injry_cnt' ELSE 'death_cnt' END AS reason
FROM v WHERE NOT ok_i OR NOT ok_d
