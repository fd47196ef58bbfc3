-- uses: gamelog_typed_games
WITH records AS (
    SELECT *, false AS incoming FROM gamestats
    UNION ALL BY NAME
    SELECT *, true AS incoming FROM gamelog_typed_games
)
SELECT date, game_number, home_team,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN bool_and(incoming) OVER game THEN 'inserted'
            ELSE 'updated' END AS action,
       site_id, visiting_team, visiting_score, home_score, visiting_home_runs, home_home_runs,
       game_time_minutes
FROM records
WHERE date IS NOT NULL AND game_number IS NOT NULL AND home_team IS NOT NULL
WINDOW game AS (PARTITION BY date, game_number, home_team)
QUALIFY row_number() OVER (
    game ORDER BY incoming DESC, file_name DESC, line_no DESC, game_id DESC) = 1
