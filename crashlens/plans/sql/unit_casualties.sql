-- Each unit's injuries plus deaths, as a double and truncated.
WITH du AS (SELECT DISTINCT * FROM units)
SELECT crash_id, unit_nbr, veh_make_id, tot_injry_cnt, death_cnt,
       TRY_CAST(tot_injry_cnt AS DOUBLE) + TRY_CAST(death_cnt AS DOUBLE) AS casualties_value,
       TRY_CAST(trunc(TRY_CAST(tot_injry_cnt AS DOUBLE) + TRY_CAST(death_cnt AS DOUBLE)) AS INTEGER) AS casualties
FROM du
