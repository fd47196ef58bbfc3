-- uses: matches
SELECT target_id,
       row_number() OVER (PARTITION BY target_id ORDER BY date DESC, game_id)::INT AS position,
       game_id, date, temp_f, wind_mph, bearing, total_runs, total_home_runs, game_time_minutes,
       dt::DOUBLE AS temperature_delta, ds::DOUBLE AS wind_speed_delta, db AS wind_direction_delta
FROM matches
QUALIFY position <= 10
