-- Distinct crashes per clock hour, from new reports received within 10 days of the crash.
WITH t AS (SELECT crash_id, crash_time, TRY_CAST(crash_time AS TIMESTAMP) AS happened, TRY_CAST(received_time AS TIMESTAMP) AS received FROM reports
      WHERE report_kind = 'NEW' AND crash_id IS NOT NULL
        AND regexp_full_match(crash_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND regexp_full_match(received_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
SELECT crash_time[:13] || ':00:00' AS hour_start, count(DISTINCT crash_id) AS crash_count
FROM t WHERE happened <= received AND received <= happened + INTERVAL 10 DAY GROUP BY hour_start
