-- uses: period_rows
SELECT refresh_id, position, wind_direction, wind_direction_degrees FROM period_rows
