-- uses: totalled_games
SELECT site_id, month_number::INT AS month_number,
       if(month_number = 0, 'All', monthname(min(date))) AS month,
       count(*) AS game_count, min(date) AS date_min, max(date) AS date_max,
       round(avg(total_runs), 2) AS runs,
       round(avg(total_home_runs), 2) AS home_runs,
       round(avg(home_home_runs), 2) AS home_team_home_runs,
       round(avg(visiting_home_runs), 2) AS visiting_team_home_runs,
       round(avg(game_time_minutes), 2) AS game_time_minutes
FROM (SELECT *, unnest([0, month(date)]) AS month_number FROM totalled_games)
WHERE site_id IS NOT NULL AND month_number IS NOT NULL
GROUP BY site_id, month_number
