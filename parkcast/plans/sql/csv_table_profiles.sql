-- uses: table_role_ranking, csv_values
WITH figures AS (
    SELECT schema_name, table_name, column_name,
           min(coalesce(date_value, timestamp_value::DATE)) AS first_day,
           max(coalesce(date_value, timestamp_value::DATE)) AS last_day,
           printf('%.2f', sum(number)::VARCHAR::DOUBLE / count(number))::DOUBLE AS mean,
           sum((number > 0)::INT)::BIGINT AS positive
    FROM csv_values
    GROUP BY ALL
)
SELECT schema_name, table_name, row_count AS record_count,
       max(first_day) FILTER (column_name = date_column) AS date_min,
       max(last_day) FILTER (column_name = date_column) AS date_max,
       max(mean) FILTER (column_name = temperature_column) AS avg_temp,
       max(mean) FILTER (column_name = wind_column) AS avg_wind_speed,
       max(positive) FILTER (column_name = precipitation_column) AS precip_days
FROM table_role_ranking LEFT JOIN figures USING (schema_name, table_name)
GROUP BY 1, 2, 3
