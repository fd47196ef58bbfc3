-- uses: csv_values
SELECT file_name, line_no, column_name, raw_text, date_value
FROM csv_values
WHERE data_type = 'date'
