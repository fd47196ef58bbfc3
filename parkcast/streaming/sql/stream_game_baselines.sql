-- uses: gamelog_typed_games
WITH games AS (
    SELECT *
    FROM gamelog_typed_games
    WHERE date IS NOT NULL AND game_number IS NOT NULL AND home_team IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, game_number, home_team ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT site_id, month(date)::INT AS month_number, count(*) AS game_count,
       round(avg(total_runs), 2) AS runs, round(avg(total_home_runs), 2) AS home_runs,
       round(avg(game_time_minutes), 2) AS game_time_minutes
FROM games
WHERE site_id IS NOT NULL
GROUP BY ALL
