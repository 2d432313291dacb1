-- Rows and distinct unit keys per restriction value.
SELECT restriction, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS unit_count
FROM (SELECT drvr_lic_restric_id AS restriction, crash_id, unit_nbr, count(*) AS n
      FROM restrictions GROUP BY drvr_lic_restric_id, crash_id, unit_nbr)
GROUP BY restriction
