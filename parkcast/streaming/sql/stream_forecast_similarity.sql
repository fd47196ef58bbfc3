-- uses: forecast_to_similar_games
SELECT site_id, refresh_id, fetched_at, high_temperature_f, wind_speed_mph, wind_direction_degrees,
       matched_game_count, runs, home_runs, game_time_minutes
FROM forecast_to_similar_games JOIN forecast_refreshes USING (refresh_id, site_id)
WHERE status != 'incomplete'
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, refresh_id DESC) = 1
