-- uses: period_rows
SELECT refresh_id, position, site_id, name, start_time, starts_at, is_daytime, temperature_f,
       summary, wind_speed_mph, wind_direction_degrees
FROM period_rows
