-- uses: played_games
WITH faced AS (
    SELECT g.*, coalesce(center_field_bearing, 22.5) AS facing,
           center_field_bearing IS NOT NULL AS oriented,
           (floor((bearing - facing + 33.75) / 22.5)::INT + 16) % 16 AS sector
    FROM played_games g LEFT JOIN park_orientations USING (site_id)
    WHERE bearing IS NOT NULL
)
SELECT site_id,
       ['In from Left Center Field', 'In from Center', 'In from Right-Center Field',
        'In from Right Field', 'In from Right Field', 'Cross from Right Field Corner',
        'Out to Left Field', 'Out to Left Field', 'Out to Left Center Field',
        'Out to Dead Center Field', 'Out to Right Center Field', 'Out to Right Field',
        'Out to Right Field', 'Cross from Left Field Corner', 'In from Left Field',
        'In from Left Field'][sector + 1] AS field_wind,
       facing AS center_field_bearing, oriented, count(*) AS games, avg(total_runs) AS runs,
       avg(total_home_runs) AS home_runs, avg(game_time_minutes) AS game_time_minutes
FROM faced
GROUP BY ALL
