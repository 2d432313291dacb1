-- Rows, distinct rows and repeated keys per crash table.
SELECT 'units' AS table_name,
       (SELECT count(*) FROM units) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM units)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT crash_id, unit_nbr FROM (SELECT DISTINCT * FROM units)
                              GROUP BY crash_id, unit_nbr HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'persons' AS table_name,
       (SELECT count(*) FROM persons) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM persons)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT crash_id, unit_nbr, prsn_nbr FROM (SELECT DISTINCT * FROM persons)
                              GROUP BY crash_id, unit_nbr, prsn_nbr HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'damages' AS table_name,
       (SELECT count(*) FROM damages) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM damages)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT crash_id FROM (SELECT DISTINCT * FROM damages)
                              GROUP BY crash_id HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'restrictions' AS table_name,
       (SELECT count(*) FROM restrictions) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM restrictions)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT crash_id, unit_nbr, prsn_nbr FROM (SELECT DISTINCT * FROM restrictions)
                              GROUP BY crash_id, unit_nbr, prsn_nbr HAVING count(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'charges' AS table_name,
       (SELECT count(*) FROM charges) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM charges)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT crash_id, unit_nbr, prsn_nbr FROM (SELECT DISTINCT * FROM charges)
                              GROUP BY crash_id, unit_nbr, prsn_nbr HAVING count(*) >= 2)) AS repeated_keys
