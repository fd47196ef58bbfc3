-- uses: weather_upsert, corrected_readings, park_stations
WITH days AS (
    SELECT site_id, date FROM gamestats
    UNION
    SELECT site_id, try_cast(replace(date, '/', '-') AS DATE) FROM game_dates
    WHERE regexp_full_match(date, '\d{4}[-/]\d\d[-/]\d\d')
), seen AS (
    SELECT site_id, timezone(p.timezone, timezone('UTC', observed_at))::DATE AS date,
           count(*) AS n, max(temperature_c) AS high, min(temperature_c) AS low,
           avg(temperature_c) AS mean, max(wind_kmh) AS speed,
           sum(wind_kmh * sin(radians(bearing))) AS east,
           sum(wind_kmh * cos(radians(bearing))) AS north
    FROM park_stations p JOIN corrected_readings USING (station_id)
    GROUP BY ALL
), sides AS (
    SELECT site_id, date, coalesce(n, 0) AS readings,
           [temperature_2m_max, temperature_2m_min, temperature_2m_mean, windspeed_10m_max,
            wind_direction_10m_dominant] AS archived,
           [high, low, mean, speed,
            if(sqrt(east * east + north * north) >= 1e-6,
               floor(round(degrees(atan2(east, north)) + 360, 6) + 0.5) % 360, NULL)] AS observed,
           [coalesce(archived[i], observed[i]) FOR i IN range(1, 6)] AS v,
           [if(v[i] IS NULL, 'missing', if(archived[i] IS NULL, 'station', 'archive'))
            FOR i IN range(1, 6)] AS s
    FROM days LEFT JOIN weather_upsert USING (site_id, date) LEFT JOIN seen USING (site_id, date)
    WHERE site_id IS NOT NULL AND date IS NOT NULL
)
SELECT site_id, date, readings,
       v[1] AS temperature_2m_max, s[1] AS temperature_2m_max_source,
       v[2] AS temperature_2m_min, s[2] AS temperature_2m_min_source,
       v[3] AS temperature_2m_mean, s[3] AS temperature_2m_mean_source,
       v[4] AS windspeed_10m_max, s[4] AS windspeed_10m_max_source,
       v[5]::INT AS wind_direction_10m_dominant, s[5] AS wind_direction_10m_dominant_source
FROM sides
