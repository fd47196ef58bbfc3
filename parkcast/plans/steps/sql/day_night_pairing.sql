-- uses: daytime_periods
SELECT refresh_id, day_no, temperature_f AS high_f, low_f FROM daytime_periods
