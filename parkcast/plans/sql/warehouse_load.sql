SELECT site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY date, game_id)::INT AS position,
       game_id, date, home_team, visiting_team, home_score, visiting_score,
       temperature_2m_max, precipitation_sum, windspeed_10m_max
FROM gamestats JOIN gameday_weather USING (site_id, date)
QUALIFY position <= 5
