-- uses: totalled_games, weather_enrich
SELECT site_id, wind_direction_10m_dominant_baseball AS field_wind, count(*) AS games,
       avg(total_runs) AS runs, avg(total_home_runs) AS home_runs,
       avg(game_time_minutes) AS game_time_minutes
FROM totalled_games JOIN (SELECT DISTINCT * FROM weather_enrich) USING (site_id, date)
WHERE field_wind IS NOT NULL
GROUP BY ALL
