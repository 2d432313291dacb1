-- Every crash as its latest usable report left it, without withdrawn ones.
WITH ok AS (SELECT * FROM reports
      WHERE crash_id IS NOT NULL AND report_kind IN ('NEW', 'AMENDED', 'WITHDRAWN')
        AND regexp_full_match(received_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(received_time AS TIMESTAMP) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY received_time DESC, report_id DESC NULLS LAST,
                                   report_kind DESC, crash_time DESC NULLS LAST) AS n FROM ok),
reg AS (SELECT crash_id, report_id, report_kind, crash_time, received_time FROM r WHERE n = 1 AND report_kind <> 'WITHDRAWN')
SELECT * FROM reg
