-- uses: csv_columns, csv_values
SELECT schema_name, table_name, position, c.column_name, c.data_type,
       count(line_no) AS row_count,
       CASE c.data_type WHEN 'date' THEN count(date_value)
                        WHEN 'timestamp' THEN count(timestamp_value)
                        ELSE count(raw_text) END AS non_null_count
FROM csv_columns c LEFT JOIN csv_values USING (schema_name, table_name, position)
GROUP BY 1, 2, 3, 4, 5
