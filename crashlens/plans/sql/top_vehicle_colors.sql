-- Vehicle colours ranked by distinct unit keys, top 10 with ties.
SELECT * FROM (SELECT color, unit_count, rank FROM (
      SELECT color, unit_count, rank() OVER (ORDER BY unit_count DESC) AS rank
      FROM (SELECT color, count(*) AS unit_count
            FROM (SELECT DISTINCT veh_color_id AS color, crash_id, unit_nbr FROM units
                  WHERE veh_color_id IS NOT NULL AND veh_color_id <> 'NA')
            GROUP BY color)) WHERE rank <= 10)
