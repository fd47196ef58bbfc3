-- uses: pairs
SELECT game_id, site_id, date, monthname(date) AS month, total_runs, total_home_runs,
       game_time_minutes, temp_f, wind_mph, bearing
FROM pairs
