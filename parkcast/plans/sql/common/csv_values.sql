-- uses: csv_cells, csv_columns
-- Every data field with the value that its column's type gives it.
SELECT schema_name, table_name, file_name, line_no, position, column_name, data_type, raw_text,
       CASE WHEN data_type = 'date' AND regexp_full_match(raw_text, ' *\d{4}[-/]\d+[-/]\d+ *')
            THEN try_strptime(trim(raw_text), ['%Y/%m/%d', '%Y-%m-%d'])::DATE END AS date_value,
       CASE WHEN data_type = 'timestamp'
             AND regexp_full_match(raw_text, ' *\d{4}[-/]\d+[-/]\d+ [\d:]+ *')
            THEN try_strptime(trim(raw_text), ['%Y/%m/%d %H:%M:%S', '%Y-%m-%d %H:%M:%S',
                                               '%Y/%m/%d %H:%M', '%Y-%m-%d %H:%M'])
            END AS timestamp_value,
       CASE WHEN data_type IN ('bigint', 'double')
            THEN try_cast(raw_text AS DECIMAL(38, 12)) END AS number
FROM csv_cells JOIN csv_columns USING (schema_name, table_name, position)
WHERE line_no > 1
