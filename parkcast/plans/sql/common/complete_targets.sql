SELECT *
FROM forecast_targets
WHERE high_temperature_f IS NOT NULL
  AND wind_speed_mph IS NOT NULL
  AND wind_direction_degrees IS NOT NULL
