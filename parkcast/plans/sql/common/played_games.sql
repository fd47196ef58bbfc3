-- uses: totalled_games, weather_days
-- Every game once, with its day's weather.
SELECT * FROM totalled_games JOIN weather_days USING (site_id, date)
