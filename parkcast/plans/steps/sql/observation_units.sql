-- uses: readings
SELECT observation_id,
       round_even(temperature_c * 9 / 5 + 32, 0)::INT AS temperature_f,
       round_even(heat_index_c * 9 / 5 + 32, 0)::INT AS heat_index_f,
       round_even(wind_chill_c * 9 / 5 + 32, 0)::INT AS wind_chill_f,
       round_even(humidity, 0)::INT AS humidity_percent,
       round_even(wind_kmh * 0.621371, 0)::INT AS wind_speed_mph
FROM readings
