-- uses: weather_baseline_report, game_baseline_report
WITH dated AS (
    SELECT target_id, site_id,
           month(timezone(b.timezone, timezone('UTC', generated_at)))::INT AS month_number
    FROM forecast_targets LEFT JOIN ballparks b USING (site_id)
)
SELECT dated.*, temperature, wind_speed, runs, home_runs, game_time_minutes
FROM dated
LEFT JOIN weather_baseline_report USING (site_id, month_number)
LEFT JOIN game_baseline_report USING (site_id, month_number)
