-- Every driver ZIP ranked by alcohol-positive drivers in crashed cars.
WITH du AS (SELECT DISTINCT * FROM units),
j AS (SELECT p.drvr_zip AS zip
      FROM persons p JOIN du u ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
      WHERE p.prsn_alc_rslt_id = 'Positive' AND p.drvr_zip IS NOT NULL
        AND contains(u.veh_body_styl_id, 'CAR')),
g AS (SELECT zip, count(*) AS involvement_count FROM j GROUP BY zip),
r AS (SELECT zip, involvement_count, rank() OVER (ORDER BY involvement_count DESC) AS rank FROM g)
SELECT * FROM r
