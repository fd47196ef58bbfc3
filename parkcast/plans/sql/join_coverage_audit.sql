WITH g AS (
    SELECT site_id, date, count(*) AS played FROM gamestats WHERE site_id IS NOT NULL GROUP BY ALL
), w AS (
    SELECT site_id, date, count(*) AS copies FROM gameday_weather GROUP BY ALL
)
SELECT site_id,
       coalesce(sum(played), 0)::BIGINT AS games,
       coalesce(sum(copies), 0)::BIGINT AS weather_rows,
       coalesce(sum(played) FILTER (date IS NULL), 0)::BIGINT AS undated_games,
       coalesce(sum(played) FILTER (copies > 0), 0)::BIGINT AS games_with_weather,
       games - undated_games - games_with_weather AS games_without_weather,
       count(*) FILTER (played IS NULL) AS idle_weather_days,
       coalesce(sum(played * copies), 0)::BIGINT AS joined_rows,
       joined_rows - games_with_weather AS surplus_rows
FROM g FULL JOIN w USING (site_id, date)
GROUP BY site_id
