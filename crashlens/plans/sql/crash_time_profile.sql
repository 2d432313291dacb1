-- Crashes of the register by weekday and hour, with deadly ones and those with alcohol.
WITH ok AS (SELECT * FROM reports
      WHERE crash_id IS NOT NULL AND report_kind IN ('NEW', 'AMENDED', 'WITHDRAWN')
        AND regexp_full_match(received_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(received_time AS TIMESTAMP) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY received_time DESC, report_id DESC NULLS LAST,
                                   report_kind DESC, crash_time DESC NULLS LAST) AS n FROM ok),
reg AS (SELECT crash_id, report_id, report_kind, crash_time, received_time FROM r WHERE n = 1 AND report_kind <> 'WITHDRAWN'),
t AS (SELECT crash_id, CAST(crash_time AS TIMESTAMP) AS happened FROM reg
      WHERE regexp_full_match(crash_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(crash_time AS TIMESTAMP) IS NOT NULL),
w AS (SELECT CAST(d AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) a(d), range(24) b(h))
SELECT weekday, hour, count(crash_id) AS crash_count,
       count(crash_id) FILTER (crash_id IN (SELECT crash_id FROM persons WHERE prsn_injry_sev_id = 'KILLED')) AS fatal_count,
       count(crash_id) FILTER (crash_id IN (SELECT crash_id FROM persons WHERE prsn_alc_rslt_id = 'Positive')) AS alcohol_count
FROM w LEFT JOIN t ON isodow(happened) = weekday AND hour(happened) = hour GROUP BY weekday, hour
