-- Each observation that has a valid body and time, once.
WITH bodies AS (
    SELECT DISTINCT observation_id, station_id, fetched_at,
           try_cast(body AS JSON) -> 'properties' AS p
    FROM station_observations
)
SELECT observation_id, station_id, fetched_at,
       p ->> 'timestamp' AS updated_at,
       timezone('UTC', try_cast(updated_at AS TIMESTAMPTZ)) AS observed_at,
       p ->> 'textDescription' AS description,
       (p ->> '$.temperature.value')::DOUBLE AS temperature_c,
       (p ->> '$.heatIndex.value')::DOUBLE AS heat_index_c,
       (p ->> '$.windChill.value')::DOUBLE AS wind_chill_c,
       (p ->> '$.relativeHumidity.value')::DOUBLE AS humidity,
       (p ->> '$.windSpeed.value')::DOUBLE AS wind_kmh,
       (p ->> '$.windDirection.value')::DOUBLE AS bearing
FROM bodies
WHERE observed_at IS NOT NULL
  AND regexp_full_match(updated_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(Z|[+-]\d\d:\d\d)')
