-- uses: totalled_games
SELECT DISTINCT site_id, date, count(*) OVER recent AS games,
       avg(total_runs) OVER recent AS runs,
       avg(total_home_runs) OVER recent AS home_runs,
       avg(game_time_minutes) OVER recent AS game_time_minutes
FROM totalled_games
WHERE site_id IS NOT NULL AND date IS NOT NULL
WINDOW recent AS (PARTITION BY site_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
