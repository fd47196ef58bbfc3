-- uses: today_forecast_report, park_stations, observation_readings
SELECT refresh_id, site_id, high_temperature_f, max(temperature_f) AS observed_max_f,
       max(observed_at) AS last_observed_at, observed_max_f > high_temperature_f AS overtaken
FROM today_forecast_report
JOIN forecast_refreshes USING (refresh_id, site_id)
JOIN park_stations USING (site_id)
JOIN observation_readings USING (station_id)
WHERE high_temperature_f IS NOT NULL AND temperature_f IS NOT NULL
  AND observed_at >= fetched_at AND observed_at < fetched_at + INTERVAL 3 HOUR
GROUP BY 1, 2, 3
