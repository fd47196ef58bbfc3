-- uses: readings, observation_readings
SELECT observation_id, bearing, wind_cardinal
FROM readings JOIN observation_readings USING (observation_id)
