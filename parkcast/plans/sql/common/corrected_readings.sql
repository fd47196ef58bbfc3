-- uses: readings
SELECT *
FROM readings
QUALIFY observation_id = max(observation_id) OVER (PARTITION BY station_id, observed_at)
