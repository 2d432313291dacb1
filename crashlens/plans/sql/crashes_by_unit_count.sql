-- Crashes per number of distinct units.
SELECT unit_count, count(*) AS crash_count
FROM (SELECT crash_id, count(DISTINCT unit_nbr) AS unit_count FROM units
      WHERE crash_id IS NOT NULL GROUP BY crash_id)
GROUP BY unit_count
