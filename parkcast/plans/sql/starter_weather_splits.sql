-- uses: played_games
WITH slots AS (
    UNPIVOT (
        SELECT game_id, temp_f, home_score, visiting_score, COLUMNS('_starting_.*_id$')
        FROM played_games
        WHERE temp_f + total_runs IS NOT NULL
    ) ON COLUMNS('_starting_') INTO NAME slot VALUE player_id
), appearances AS (
    SELECT DISTINCT game_id, player_id, slot LIKE 'home%' AS at_home,
           if(slot LIKE '%pitcher%', 'pitcher', 'batter') AS role,
           if(temp_f < 55, 'cold', if(temp_f > 84, 'hot', 'mild')) AS band,
           if(at_home, home_score, visiting_score) AS own,
           if(at_home, visiting_score, home_score) AS other
    FROM slots
)
SELECT player_id, role, band, count(*) AS starts, count(*) FILTER (own > other) AS wins,
       avg(own) AS runs_for, avg(other) AS runs_against
FROM appearances
GROUP BY 1, 2, 3
