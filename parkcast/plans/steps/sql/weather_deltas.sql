-- uses: complete_targets, weather_rows
WITH newest AS (
    SELECT *
    FROM complete_targets
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY generated_at DESC, target_id DESC) = 1
)
SELECT target_id, site_id, date, temp_f, wind_mph, bearing,
       round(abs(temp_f - high_temperature_f), 2) AS temperature_delta,
       round(abs(wind_mph - wind_speed_mph), 2) AS wind_speed_delta,
       180 - abs(180 - abs(bearing - wind_direction_degrees)) AS wind_direction_delta
FROM newest JOIN weather_rows USING (site_id)
