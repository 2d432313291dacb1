-- Exact numbers of crashes with both or only one of two conditions.
WITH m AS (SELECT DISTINCT 'alcohol' AS condition, crash_id FROM persons WHERE prsn_alc_rslt_id = 'Positive' AND crash_id IS NOT NULL
      UNION ALL SELECT DISTINCT 'damage', crash_id FROM damages WHERE crash_id IS NOT NULL
      UNION ALL SELECT DISTINCT 'killed', crash_id FROM persons WHERE prsn_injry_sev_id = 'KILLED' AND crash_id IS NOT NULL
      UNION ALL SELECT DISTINCT 'speeding', crash_id FROM charges WHERE contains(charge, 'SPEED') AND crash_id IS NOT NULL),
names AS (SELECT unnest(['alcohol', 'damage', 'killed', 'speeding']) AS condition),
own AS (SELECT condition, (SELECT count(*) FROM m WHERE m.condition = names.condition) AS n FROM names),
pairs AS (SELECT a.condition AS condition_a, b.condition AS condition_b, a.n AS n_a, b.n AS n_b,
      (SELECT count(*) FROM m x JOIN m y USING (crash_id) WHERE x.condition = a.condition AND y.condition = b.condition) AS n_both
      FROM own a JOIN own b ON a.condition < b.condition)
SELECT condition_a, condition_b, CAST(n_both AS DOUBLE) AS both_estimate, CAST(n_a - n_both AS DOUBLE) AS only_a_estimate, CAST(n_b - n_both AS DOUBLE) AS only_b_estimate FROM pairs
