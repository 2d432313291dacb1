-- Crashes of each day known the same day and ten days on, and the number expected from the growth of settled days.
WITH t AS (SELECT crash_id, TRY_CAST(crash_time AS TIMESTAMP) AS happened, TRY_CAST(received_time AS TIMESTAMP) AS received FROM reports
      WHERE report_kind = 'NEW' AND crash_id IS NOT NULL
        AND regexp_full_match(crash_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND regexp_full_match(received_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')),
d AS (SELECT CAST(happened AS DATE) AS crash_day, crash_id, min(date_diff('day', CAST(happened AS DATE), CAST(received AS DATE))) AS after
      FROM t WHERE happened <= received GROUP BY ALL),
n AS (SELECT crash_day, count(*) FILTER (after = 0) AS known_count, count(*) AS final_count FROM d WHERE after <= 10 GROUP BY crash_day)
SELECT crash_day, known_count,
       known_count * (SELECT CAST(sum(final_count) AS DOUBLE) / nullif(sum(known_count), 0) FROM n e WHERE e.crash_day <= n.crash_day - 10) AS expected_count,
       final_count FROM n
