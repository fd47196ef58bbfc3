-- uses: archive_daily_weather
SELECT s.*, w.* EXCLUDE (site_id, date, response_id, entries)
FROM game_dates s
JOIN archive_daily_weather w
  ON w.site_id = s.site_id AND w.date::VARCHAR = replace(s.date, '/', '-')
