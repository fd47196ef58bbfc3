-- uses: gameday_weather_build
SELECT *, NULL::VARCHAR AS problem FROM gameday_weather_build
UNION ALL BY NAME
SELECT *, 'no weather for the date' AS problem
FROM game_dates ANTI JOIN gameday_weather_build USING (site_id, line_no)
WHERE date != ''
