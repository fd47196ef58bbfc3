-- uses: weather_deltas
SELECT *
FROM weather_deltas
WHERE temperature_delta <= 5 AND wind_speed_delta <= 5 AND wind_direction_delta <= 22
