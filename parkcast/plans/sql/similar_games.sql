-- uses: matches
SELECT target_id, game_id, date, dt::DOUBLE AS temperature_delta, ds::DOUBLE AS wind_speed_delta,
       db AS wind_direction_delta
FROM matches
