-- uses: complete_targets, weather_days
WITH gaps AS (
    SELECT target_id, d.site_id, date,
           round(temp_f * 10) - high_temperature_f * 10 AS dt,
           round(wind_mph * 10) - wind_speed_mph * 10 AS ds,
           180 - abs(180 - abs(bearing - wind_direction_degrees)) AS db
    FROM complete_targets, weather_days d
    WHERE temp_f + wind_mph + bearing IS NOT NULL
)
SELECT target_id,
       row_number() OVER (
           PARTITION BY target_id
           ORDER BY 484 * (dt * dt + ds * ds) + 2500 * db * db, site_id, date)::INT AS position,
       site_id, date, sqrt((dt / 50) ** 2 + (ds / 50) ** 2 + (db / 22) ** 2) AS distance
FROM gaps
QUALIFY position <= 10
