-- Persons rows per driver ZIP status.
SELECT CASE WHEN drvr_zip IS NULL THEN 'missing'
            WHEN regexp_full_match(drvr_zip, '[0-9]{5}') THEN 'valid'
            WHEN regexp_full_match(drvr_zip, '[0-9]{5}-[0-9]{4}') THEN 'zip_plus4'
            ELSE 'invalid' END AS zip_status,
       count(*) AS row_count
FROM persons GROUP BY 1
