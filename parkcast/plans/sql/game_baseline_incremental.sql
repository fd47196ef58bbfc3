-- uses: totalled_games
SELECT DISTINCT site_id, month(date)::INT AS month_number, year(date)::INT AS season,
       count(*) OVER so_far AS game_count,
       avg(total_runs) OVER so_far AS runs,
       avg(total_home_runs) OVER so_far AS home_runs,
       avg(game_time_minutes) OVER so_far AS game_time_minutes
FROM totalled_games
WHERE site_id IS NOT NULL AND date IS NOT NULL
WINDOW so_far AS (PARTITION BY site_id, month(date) ORDER BY year(date))
