-- uses: refresh_lists
WITH listed AS (
    SELECT refresh_id, site_id, fetched_at,
           unnest(periods) AS p, generate_subscripts(periods, 1)::INT AS position
    FROM refresh_lists
)
SELECT refresh_id, site_id, fetched_at, position,
       p ->> 'name' AS name,
       p ->> 'startTime' AS start_time,
       CASE WHEN regexp_full_match(
                start_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(Z|[+-]\d\d:\d\d)')
            THEN timezone('UTC', try_cast(start_time AS TIMESTAMPTZ)) END AS starts_at,
       (p ->> 'isDaytime')::BOOLEAN AS is_daytime,
       (p ->> 'temperature')::INT AS temperature_f,
       p ->> 'shortForecast' AS summary,
       p ->> 'windSpeed' AS wind_speed,
       p ->> 'windDirection' AS wind_direction,
       round_even(list_avg(regexp_extract_all(wind_speed, '[0-9]+')::DOUBLE[]), 0)::INT
           AS wind_speed_mph,
       round_even(22.5::DOUBLE * (list_position(
           string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' '),
           upper(regexp_replace(wind_direction, '^\s+|\s+$', '', 'g'))) - 1), 0)::INT
           AS wind_direction_degrees,
       CASE WHEN starts_at IS NOT NULL THEN strftime(try_cast(start_time[1:10] AS DATE), '%a')
            ELSE coalesce(name, 'Day') END AS label
FROM listed
