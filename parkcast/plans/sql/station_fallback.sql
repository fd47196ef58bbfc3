-- uses: corrected_readings
WITH listed AS (
    SELECT site_id, generate_subscripts(observation_stations, 1)::INT AS station_position,
           split_part(rtrim(unnest(observation_stations), '/'), '/', -1) AS station_id
    FROM ballparks
), fresh AS (
    SELECT refresh_id, station_position, station_id, observed_at, temperature_c
    FROM forecast_refreshes f JOIN listed USING (site_id) JOIN corrected_readings USING (station_id)
    WHERE temperature_c IS NOT NULL
      AND observed_at BETWEEN f.fetched_at - INTERVAL 2 HOUR AND f.fetched_at
)
SELECT refresh_id, site_id, station_position, station_id, observed_at, temperature_c
FROM forecast_refreshes JOIN ballparks USING (site_id) LEFT JOIN fresh USING (refresh_id)
QUALIFY row_number() OVER (PARTITION BY refresh_id ORDER BY station_position, observed_at DESC) = 1
