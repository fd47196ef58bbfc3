SELECT 'raw' AS schema_name, 'gamestats' AS table_name, count(*) AS record_count,
       min(date) AS date_min, max(date) AS date_max
FROM gamestats
UNION ALL
SELECT 'raw', 'gameday_weather', count(*), min(date), max(date) FROM gameday_weather
