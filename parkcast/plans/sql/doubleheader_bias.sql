-- uses: complete_targets, matches
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY target_id, game_id) = 1 AS once FROM matches
)
SELECT target_id, count(game_id) AS pair_count, count(DISTINCT game_id) AS game_count,
       avg(total_runs) AS runs_by_pair,
       avg(total_runs) FILTER (once) AS runs_by_game,
       avg(total_home_runs) AS home_runs_by_pair,
       avg(total_home_runs) FILTER (once) AS home_runs_by_game
FROM complete_targets LEFT JOIN marked USING (target_id)
GROUP BY target_id
