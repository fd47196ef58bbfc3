-- uses: weather_baseline_report
SELECT site_id, 'gameday_weather' AS source_table, record_count,
       min(date) AS date_min, max(date) AS date_max,
       temperature AS avg_temp, wind_speed AS avg_wind_speed,
       count(*) FILTER (round(precipitation_sum / 25.4, 3) > 0) AS precip_days
FROM gameday_weather JOIN weather_baseline_report USING (site_id)
WHERE month_number = 0
GROUP BY site_id, record_count, temperature, wind_speed
