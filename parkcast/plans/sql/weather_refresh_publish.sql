-- uses: current_conditions_report, today_forecast_report
WITH good AS (
    SELECT refresh_id, f.site_id, fetched_at AS generated_at, temperature_f, comfort, wind_label,
           high_temperature_f, t.wind_speed_mph AS forecast_wind_mph, wind_direction_degrees
    FROM forecast_refreshes f
    JOIN current_conditions_report USING (refresh_id)
    JOIN today_forecast_report t USING (refresh_id)
)
SELECT b.site_id,
       (SELECT count(*) FROM forecast_refreshes f WHERE f.site_id = b.site_id) AS refreshes,
       (SELECT count(*) FROM forecast_refreshes f ANTI JOIN good USING (refresh_id)
        WHERE f.site_id = b.site_id) AS failed,
       g.* EXCLUDE (site_id)
FROM ballparks b LEFT JOIN good g ON g.site_id = b.site_id
QUALIFY row_number() OVER (PARTITION BY b.site_id ORDER BY generated_at DESC, refresh_id DESC) = 1
