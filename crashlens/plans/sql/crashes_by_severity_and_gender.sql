-- Distinct crashes per injury severity and gender.
SELECT severity, gender, count(*) AS crash_count
FROM (SELECT DISTINCT prsn_injry_sev_id AS severity, prsn_gndr_id AS gender, crash_id FROM persons)
GROUP BY severity, gender
