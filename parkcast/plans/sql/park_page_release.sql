-- uses: dashboard_refresh, weather_baseline_report, game_baseline_report
WITH released AS (
    SELECT site_id, 'weather' AS document, refresh_id, temperature_f::DOUBLE AS headline,
           outlook_days AS entries
    FROM dashboard_refresh
    UNION ALL
    SELECT site_id, 'forecast_similarity', refresh_id, similar_runs, least(matched_game_count, 10)
    FROM dashboard_refresh WHERE matched_game_count IS NOT NULL
    UNION ALL
    SELECT site_id, 'weather_averages', NULL, max(temperature) FILTER (month_number = 0),
           count(*) - 1
    FROM weather_baseline_report GROUP BY site_id
    UNION ALL
    SELECT site_id, 'ball_averages', NULL, max(runs) FILTER (month_number = 0), count(*) - 1
    FROM game_baseline_report GROUP BY site_id
), wanted AS (
    SELECT site_id,
           unnest(['weather', 'forecast_similarity', 'weather_averages', 'ball_averages']) document
    FROM ballparks
)
SELECT site_id, document, entries IS NOT NULL AS found, refresh_id, headline,
       entries::INT AS entries
FROM wanted LEFT JOIN released USING (site_id, document)
