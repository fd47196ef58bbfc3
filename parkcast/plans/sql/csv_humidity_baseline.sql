-- uses: table_role_ranking, csv_columns, csv_values
WITH chosen AS (
    SELECT schema_name, table_name, date_column,
           arg_min(column_name, list_position(
               ['relative_humidity_2m_mean', 'relative_humidity_2m_avg', 'relative_humidity_mean',
                'relative_humidity', 'humidity'], column_name)) AS humidity_column
    FROM csv_columns JOIN table_role_ranking USING (schema_name, table_name)
    GROUP BY 1, 2, 3
), records AS (
    SELECT schema_name, table_name, humidity_column, file_name, line_no,
           max(month(coalesce(date_value, timestamp_value::DATE)))
               FILTER (column_name = date_column) AS own_month,
           max(number) FILTER (column_name = humidity_column) AS value
    FROM chosen LEFT JOIN csv_values USING (schema_name, table_name)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT schema_name, table_name, month_number::INT AS month_number, humidity_column,
       count(line_no) AS record_count,
       printf('%.2f', sum(value)::VARCHAR::DOUBLE / count(value))::DOUBLE AS humidity
FROM (SELECT *, unnest([0, own_month]) AS month_number FROM records)
WHERE month_number IS NOT NULL
GROUP BY 1, 2, 3, 4
