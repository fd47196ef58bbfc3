-- uses: totalled_games, weather_enrich
SELECT weather_code_description AS description, count(*) AS games, avg(total_runs) AS runs,
       avg(game_time_minutes) AS game_time_minutes, avg(attendance) AS attendance
FROM totalled_games JOIN (SELECT DISTINCT * FROM weather_enrich) USING (site_id, date)
GROUP BY ALL
