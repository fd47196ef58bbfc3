-- uses: usable_responses
WITH days AS (
    SELECT *, unnest(range(json_array_length(daily, 'time')::INT))::INT AS i FROM usable_responses
)
SELECT site_id, (daily -> 'time' ->> i)::DATE AS date, fetched_at, response_id, i AS entry_no,
       (daily -> 'weather_code' ->> i)::INT AS weather_code,
       (daily -> 'temperature_2m_max' ->> i)::DOUBLE AS temperature_2m_max,
       (daily -> 'temperature_2m_min' ->> i)::DOUBLE AS temperature_2m_min,
       (daily -> 'temperature_2m_mean' ->> i)::DOUBLE AS temperature_2m_mean,
       (daily -> 'apparent_temperature_max' ->> i)::DOUBLE AS apparent_temperature_max,
       (daily -> 'apparent_temperature_min' ->> i)::DOUBLE AS apparent_temperature_min,
       (daily -> 'precipitation_sum' ->> i)::DOUBLE AS precipitation_sum,
       (daily -> 'rain_sum' ->> i)::DOUBLE AS rain_sum,
       (daily -> 'snowfall_sum' ->> i)::DOUBLE AS snowfall_sum,
       (daily -> 'precipitation_hours' ->> i)::DOUBLE AS precipitation_hours,
       (daily -> 'windspeed_10m_max' ->> i)::DOUBLE AS windspeed_10m_max,
       (daily -> 'windgusts_10m_max' ->> i)::DOUBLE AS windgusts_10m_max,
       (daily -> 'wind_direction_10m_dominant' ->> i)::INT AS wind_direction_10m_dominant
FROM days
