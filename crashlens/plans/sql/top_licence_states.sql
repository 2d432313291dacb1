-- Licence states ranked by distinct unit keys, top 25 with ties.
SELECT * FROM (SELECT state, unit_count, rank FROM (
      SELECT state, unit_count, rank() OVER (ORDER BY unit_count DESC) AS rank
      FROM (SELECT state, count(*) AS unit_count
            FROM (SELECT DISTINCT veh_lic_state_id AS state, crash_id, unit_nbr FROM units
                  WHERE veh_lic_state_id IS NOT NULL AND veh_lic_state_id <> 'NA')
            GROUP BY state)) WHERE rank <= 25)
