-- Killed persons per age band, with distinct crashes (a NULL crash id counts once).
WITH k AS (
  SELECT CASE WHEN NOT coalesce(regexp_full_match(prsn_age, '[0-9]+'), false) THEN 'unknown'
              WHEN TRY_CAST(prsn_age AS INTEGER) IS NULL THEN 'unknown'
              WHEN TRY_CAST(prsn_age AS INTEGER) < 16 THEN '0-15'
              WHEN TRY_CAST(prsn_age AS INTEGER) < 25 THEN '16-24'
              WHEN TRY_CAST(prsn_age AS INTEGER) < 35 THEN '25-34'
              WHEN TRY_CAST(prsn_age AS INTEGER) < 45 THEN '35-44'
              WHEN TRY_CAST(prsn_age AS INTEGER) < 55 THEN '45-54'
              WHEN TRY_CAST(prsn_age AS INTEGER) < 65 THEN '55-64'
              ELSE '65+' END AS age_band,
         crash_id
  FROM persons WHERE prsn_injry_sev_id = 'KILLED')
SELECT age_band, count(*) AS killed_count, count(DISTINCT crash_id) + max(CASE WHEN crash_id IS NULL THEN 1 ELSE 0 END) AS crash_count
FROM k GROUP BY age_band
