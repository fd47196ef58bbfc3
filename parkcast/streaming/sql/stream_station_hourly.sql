-- uses: readings
SELECT station_id, date_trunc('hour', observed_at) AS hour_start, count(*) AS readings,
       avg(temperature_c * 9 / 5 + 32) AS mean_temp_f, avg(humidity) AS mean_humidity,
       max(wind_kmh * 0.621371) AS max_wind_mph,
       count(*) FILTER (fetched_at > observed_at + INTERVAL 1 HOUR) AS late_readings
FROM readings
GROUP BY 1, 2
