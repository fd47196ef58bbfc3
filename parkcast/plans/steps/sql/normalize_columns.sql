-- uses: csv_values
SELECT file_name, line_no, column_name, data_type, raw_text FROM csv_values
