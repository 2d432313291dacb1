-- Pairs of charges against the same driver, and how much more often than by chance.
WITH d AS (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr, charge FROM charges
      WHERE crash_id IS NOT NULL AND unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL AND charge IS NOT NULL),
n AS (SELECT charge, count(*) AS n FROM d GROUP BY charge),
p AS (SELECT a.charge AS charge_a, b.charge AS charge_b, count(*) AS driver_count
      FROM d a JOIN d b USING (crash_id, unit_nbr, prsn_nbr) WHERE a.charge < b.charge GROUP BY ALL)
SELECT charge_a, charge_b, driver_count, a.n AS a_count, b.n AS b_count,
       driver_count::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT crash_id, unit_nbr, prsn_nbr FROM d)) / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN n a ON a.charge = charge_a JOIN n b ON b.charge = charge_b
