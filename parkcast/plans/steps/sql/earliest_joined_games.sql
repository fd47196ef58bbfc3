SELECT site_id, game_id, date, home_team, visiting_team, home_score, visiting_score,
       temperature_2m_max, precipitation_sum, windspeed_10m_max
FROM gamestats JOIN gameday_weather USING (site_id, date)
ORDER BY date, game_id
LIMIT 5
