-- Share of Positive among Positive and Negative alcohol tests per driver licence state.
SELECT drvr_lic_state_id AS state,
       count(*) FILTER (WHERE prsn_alc_rslt_id = 'Positive') AS positive_count,
       count(*) AS tested_count,
       CAST(count(*) FILTER (WHERE prsn_alc_rslt_id = 'Positive') AS DOUBLE) / count(*) AS positive_share
FROM persons WHERE prsn_alc_rslt_id IN ('Positive', 'Negative')
GROUP BY drvr_lic_state_id
