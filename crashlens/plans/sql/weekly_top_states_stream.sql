-- Each week's five licence states with the most crashes reported in time.
WITH t AS (SELECT crash_id, TRY_CAST(crash_time AS TIMESTAMP) AS happened, TRY_CAST(received_time AS TIMESTAMP) AS received FROM reports
      WHERE report_kind = 'NEW' AND crash_id IS NOT NULL
        AND regexp_full_match(crash_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND regexp_full_match(received_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')),
w AS (SELECT DISTINCT CAST(date_trunc('week', happened) AS DATE) AS week_start, crash_id FROM t WHERE happened <= received AND received <= happened + INTERVAL 10 DAY),
s AS (SELECT DISTINCT crash_id, veh_lic_state_id AS state FROM units WHERE veh_lic_state_id <> 'NA'),
n AS (SELECT week_start, state, count(*) AS crash_count FROM w JOIN s USING (crash_id) GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY crash_count DESC) AS rank FROM n)
SELECT * FROM r WHERE rank <= 5
