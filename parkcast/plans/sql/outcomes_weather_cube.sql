-- uses: played_games
WITH banded AS (
    SELECT total_runs, total_home_runs, game_time_minutes,
           coalesce((floor(temp_f / 10) * 10)::BIGINT::VARCHAR, 'unknown') AS t,
           coalesce((floor(wind_mph / 5) * 5)::BIGINT::VARCHAR, 'unknown') AS w,
           if(precipitation_sum IS NULL, 'unknown', if(precipitation_sum > 0, 'wet', 'dry')) AS r,
           if(upper(day_night) IN ('D', 'N'), upper(day_night), 'unknown') AS d
    FROM played_games
)
SELECT coalesce(t, 'all') AS temp_band, coalesce(w, 'all') AS wind_band,
       coalesce(r, 'all') AS rain, coalesce(d, 'all') AS day_night, count(*) AS games,
       avg(total_runs) AS runs, avg(total_home_runs) AS home_runs,
       avg(game_time_minutes) AS game_time_minutes
FROM banded
GROUP BY CUBE (t, w, r, d)
HAVING games > 0
