-- Distinct crash ids in units; NULL counts once.
SELECT count(*) AS crash_count FROM (SELECT DISTINCT crash_id FROM units)
