-- uses: today_forecast_report
SELECT refresh_id, site_id, fetched_at AS generated_at, t.* EXCLUDE (refresh_id, site_id),
       CASE WHEN high_temperature_f + wind_speed_mph + wind_direction_degrees IS NULL
            THEN 'incomplete forecast' END AS problem
FROM today_forecast_report t JOIN forecast_refreshes USING (refresh_id, site_id)
