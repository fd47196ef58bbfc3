-- uses: totalled_games
SELECT month(date)::INT AS month_number, monthname(date) AS month,
       count(*) AS game_count, min(date) AS date_min, max(date) AS date_max,
       round(avg(total_runs), 2) AS runs,
       round(avg(total_home_runs), 2) AS home_runs,
       round(avg(home_home_runs), 2) AS home_team_home_runs,
       round(avg(visiting_home_runs), 2) AS visiting_team_home_runs,
       round(avg(game_time_minutes), 2) AS game_time_minutes
FROM totalled_games
WHERE date IS NOT NULL
GROUP BY 1, 2
