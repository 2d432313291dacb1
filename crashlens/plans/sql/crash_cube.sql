WITH rows AS (
    SELECT DISTINCT * FROM units
), counted AS (
    SELECT veh_lic_state_id AS state, veh_body_styl_id AS body_style, contrib_factr_1_id AS factor,
           COALESCE(CAST(crash_id AS VARCHAR), 'none') AS crash,
           CAST(TRUNC(TRY_CAST(tot_injry_cnt AS DOUBLE) + TRY_CAST(death_cnt AS DOUBLE)) AS BIGINT) AS n
    FROM rows
)
SELECT GROUPING(state) = 0 AS by_state, GROUPING(body_style) = 0 AS by_body_style, GROUPING(factor) = 0 AS by_factor,
       state, body_style, factor,
       COUNT(DISTINCT crash) AS crash_count, COUNT(*) AS unit_count, CAST(SUM(n) AS BIGINT) AS casualties
FROM counted
GROUP BY CUBE (state, body_style, factor)
