-- uses: played_games
WITH factors AS (
    SELECT *, unnest(['temp_f', 'wind_mph', 'precipitation_sum']) AS factor,
           unnest([temp_f, wind_mph, precipitation_sum]) AS x
    FROM played_games
), cases AS (
    SELECT site_id, factor, x, unnest(['runs', 'home_runs', 'game_time_minutes']) AS outcome,
           unnest([total_runs, total_home_runs, game_time_minutes]) AS y
    FROM factors
)
SELECT site_id, factor, outcome, count(x + y) AS games,
       CASE WHEN games >= 3 AND isfinite(corr(x, y)) THEN corr(x, y) END AS correlation
FROM cases
GROUP BY 1, 2, 3
