-- Injuries plus deaths per make, every make.
WITH du AS (SELECT DISTINCT * FROM units)
SELECT veh_make_id AS make,
       CAST(sum(TRY_CAST(trunc(TRY_CAST(tot_injry_cnt AS DOUBLE) + TRY_CAST(death_cnt AS DOUBLE)) AS INTEGER)) AS BIGINT) AS casualties
FROM du GROUP BY veh_make_id
