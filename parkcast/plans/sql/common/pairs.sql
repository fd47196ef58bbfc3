-- uses: totalled_games, weather_rows
-- Every game with every weather row of its day.
SELECT * FROM totalled_games JOIN weather_rows USING (site_id, date)
