-- uses: corrected_readings, park_stations
SELECT site_id, timezone(p.timezone, timezone('UTC', observed_at))::DATE AS date,
       count(*) AS readings,
       min(temperature_c * 9 / 5 + 32) AS min_temp_f,
       avg(temperature_c * 9 / 5 + 32) AS mean_temp_f,
       max(temperature_c * 9 / 5 + 32) AS max_temp_f,
       avg(humidity) AS mean_humidity,
       max(wind_kmh * 0.621371) AS max_wind_mph
FROM park_stations p JOIN corrected_readings USING (station_id)
GROUP BY ALL
