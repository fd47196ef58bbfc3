-- uses: period_rows
SELECT refresh_id, position, label FROM period_rows
