-- uses: csv_table_load
-- `roles` lists the names that a column may have in each role, best first.
WITH roles (role, names) AS (
    VALUES
    ('date', ['date', 'game_date', 'observation_date', 'record_date', 'timestamp', 'datetime']),
    ('temperature', ['temperature_2m_mean_fahrenheit', 'temperature_2m_max_fahrenheit',
                     'temperature_2m_mean', 'avg_temp', 'temperature', 'temp']),
    ('wind', ['windspeed_10m_max_mph', 'windspeed_10m_max', 'avg_wind_speed', 'wind_speed',
              'windspeed']),
    ('precipitation', ['precipitation_sum_inches', 'precipitation_sum', 'precipitation', 'precip',
                       'rain_sum_inches', 'rain_sum'])
), candidates AS (
    SELECT role, unnest(names) AS name, generate_subscripts(names, 1) AS preference FROM roles
), found AS (
    SELECT *
    FROM csv_table_load LEFT JOIN candidates ON contains(column_name, name)
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, role
                               ORDER BY column_name != name, preference, position) = 1
), scored AS (
    SELECT schema_name, table_name, row_count,
           max(column_name) FILTER (role = 'date') AS date_column,
           max(column_name) FILTER (role = 'temperature') AS temperature_column,
           max(column_name) FILTER (role = 'wind') AS wind_column,
           max(column_name) FILTER (role = 'precipitation') AS precipitation_column,
           (10 * count(role) + least(row_count, 9))::INT AS score
    FROM found
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (
    ORDER BY score DESC, list_position(['raw', 'analytics', 'main'], schema_name) NULLS LAST,
             table_name, schema_name)::INT AS position
FROM scored
