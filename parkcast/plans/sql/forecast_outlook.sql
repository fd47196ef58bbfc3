-- uses: daytime_periods
SELECT refresh_id, day_no, site_id, coalesce(start_time, '') AS start_time, label,
       coalesce(summary, 'Forecast unavailable') AS summary, temperature_f AS high_f, low_f
FROM daytime_periods
WHERE day_no <= 3
