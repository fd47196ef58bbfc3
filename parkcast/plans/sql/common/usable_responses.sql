WITH bodies AS (
    SELECT response_id, site_id, fetched_at, try_cast(body AS JSON) -> 'daily' AS daily,
           unnest(['time', 'weather_code', 'temperature_2m_max', 'temperature_2m_min',
                   'temperature_2m_mean', 'apparent_temperature_max', 'apparent_temperature_min',
                   'precipitation_sum', 'rain_sum', 'snowfall_sum', 'precipitation_hours',
                   'windspeed_10m_max', 'windgusts_10m_max']) AS needed
    FROM archive_responses
)
SELECT response_id, site_id, fetched_at, daily
FROM bodies
WHERE json_type(daily, needed) = 'ARRAY'
  AND json_array_length(daily, needed) >= json_array_length(daily, 'time')
GROUP BY ALL
HAVING count(*) = 13
