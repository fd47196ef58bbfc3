-- uses: weather_overall
SELECT 'raw' AS schema_name, 'gameday_weather' AS table_name,
       temperature AS avg_temp, wind_speed AS avg_wind_speed
FROM weather_overall
UNION ALL
SELECT 'raw', 'gamestats', NULL, NULL
