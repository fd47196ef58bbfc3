-- uses: period_rows
SELECT refresh_id, position, wind_speed, wind_speed_mph FROM period_rows
