-- Rows per table as loaded; units without exact duplicates.
SELECT 'units' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT * FROM units)
UNION ALL SELECT 'persons', count(*) FROM persons
UNION ALL SELECT 'damages', count(*) FROM damages
UNION ALL SELECT 'restrictions', count(*) FROM restrictions
UNION ALL SELECT 'charges', count(*) FROM charges
