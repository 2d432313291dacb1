-- Every make except NULL and NA ranked by injuries plus deaths.
WITH du AS (SELECT DISTINCT * FROM units),
m AS (SELECT veh_make_id AS make,
             CAST(sum(TRY_CAST(trunc(TRY_CAST(tot_injry_cnt AS DOUBLE) + TRY_CAST(death_cnt AS DOUBLE)) AS INTEGER)) AS BIGINT) AS casualties
      FROM du WHERE veh_make_id IS NOT NULL AND veh_make_id <> 'NA' GROUP BY veh_make_id),
r AS (SELECT make, casualties, rank() OVER (ORDER BY casualties DESC NULLS LAST) AS rank FROM m)
SELECT make, casualties, rank FROM r
