-- uses: table_summary
SELECT schema_name, table_name, record_count AS row_count FROM table_summary
