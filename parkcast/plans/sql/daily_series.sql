-- uses: weather_days
WITH points AS (
    SELECT site_id, date, unnest(['temperature_over_time', 'wind_speed_over_time']) AS series,
           unnest([temp_f, wind_mph]) AS value
    FROM weather_days
)
SELECT site_id, series, date,
       row_number() OVER (PARTITION BY site_id, series ORDER BY date)::INT AS position, value
FROM points
WHERE value IS NOT NULL
QUALIFY position <= 120
