-- Crashes by the shortest delay between crash and receipt among their first reports.
WITH t AS (SELECT crash_id, TRY_CAST(crash_time AS TIMESTAMP) AS happened, TRY_CAST(received_time AS TIMESTAMP) AS received FROM reports
      WHERE report_kind = 'NEW' AND crash_id IS NOT NULL
        AND regexp_full_match(crash_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND regexp_full_match(received_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')),
d AS (SELECT crash_id, min(date_diff('second', happened, received)) AS delay_seconds FROM t WHERE happened <= received GROUP BY crash_id)
SELECT crash_id, delay_seconds, rank() OVER (ORDER BY delay_seconds DESC) AS rank,
       (rank() OVER (ORDER BY delay_seconds) - 1) / count(*) OVER () AS faster_share FROM d
