-- Units painted in one of the top ten colours.
WITH du AS (SELECT DISTINCT * FROM units),
colors AS (SELECT color, unit_count, rank FROM (
      SELECT color, unit_count, rank() OVER (ORDER BY unit_count DESC) AS rank
      FROM (SELECT color, count(*) AS unit_count
            FROM (SELECT DISTINCT veh_color_id AS color, crash_id, unit_nbr FROM units
                  WHERE veh_color_id IS NOT NULL AND veh_color_id <> 'NA')
            GROUP BY color)) WHERE rank <= 10)
SELECT crash_id, unit_nbr, veh_color_id, veh_make_id FROM du
WHERE veh_color_id IN (SELECT color FROM colors)
