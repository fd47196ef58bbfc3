-- uses: weather_baseline_report
SELECT site_id, month_number, temperature, wind_speed, humidity
FROM weather_baseline_report
WHERE month_number > 0
