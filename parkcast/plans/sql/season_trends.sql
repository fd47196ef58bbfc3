-- uses: totalled_games, weather_days
WITH seasons AS (
    SELECT site_id, year(date)::INT AS season, count(*) AS games, avg(total_runs) AS runs,
           avg(game_time_minutes) AS game_time_minutes, avg(temp_f) AS temp_f
    FROM totalled_games LEFT JOIN weather_days USING (site_id, date)
    WHERE site_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, s.runs - p.runs AS runs_change,
       s.game_time_minutes - p.game_time_minutes AS minutes_change
FROM seasons s LEFT JOIN seasons p ON p.site_id = s.site_id AND p.season = s.season - 1
