-- uses: weather_refresh_publish, temperature_vs_baseline, forecast_outlook
-- uses: forecast_to_similar_games, game_baseline_report
SELECT p.site_id, refresh_id, p.temperature_f, comfort, t.month_number, trend, degrees,
       (SELECT count(*) FROM forecast_outlook o WHERE o.refresh_id = p.refresh_id)::INT
           AS outlook_days,
       matched_game_count, s.runs AS similar_runs, s.home_runs AS similar_home_runs,
       s.game_time_minutes AS similar_minutes,
       g.runs AS month_runs, g.home_runs AS month_home_runs, g.game_time_minutes AS month_minutes
FROM weather_refresh_publish p
JOIN temperature_vs_baseline t USING (refresh_id)
JOIN forecast_to_similar_games s USING (refresh_id)
LEFT JOIN game_baseline_report g ON g.site_id = p.site_id AND g.month_number = t.month_number
