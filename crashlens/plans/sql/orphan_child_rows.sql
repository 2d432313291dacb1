-- Child rows whose unit or crash has no units row.
SELECT 'persons' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.crash_id = t.crash_id AND u.unit_nbr = t.unit_nbr)) AS orphan_count
FROM persons t
UNION ALL
SELECT 'restrictions' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.crash_id = t.crash_id AND u.unit_nbr = t.unit_nbr)) AS orphan_count
FROM restrictions t
UNION ALL
SELECT 'charges' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.crash_id = t.crash_id AND u.unit_nbr = t.unit_nbr)) AS orphan_count
FROM charges t
UNION ALL
SELECT 'damages' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.crash_id = t.crash_id)) AS orphan_count
FROM damages t
