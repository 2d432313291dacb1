-- Recorded ethnicities per gender and ethnicity, copies kept.
SELECT prsn_gndr_id AS gender, prsn_ethnicity_id AS ethnicity, count(prsn_ethnicity_id) AS person_count
FROM persons GROUP BY prsn_gndr_id, prsn_ethnicity_id
