SELECT 'raw' AS schema_name, 'gameday_weather' AS table_name,
       count(*) FILTER (round(precipitation_sum / 25.4, 3) > 0) AS precip_days
FROM gameday_weather
UNION ALL
SELECT 'raw', 'gamestats', NULL
