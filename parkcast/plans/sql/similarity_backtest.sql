-- uses: played_games
WITH games AS (
    SELECT game_id, site_id, date, total_runs AS runs, bearing,
           temp_f::DECIMAL(12, 1) AS temp_f, wind_mph::DECIMAL(12, 1) AS wind_mph
    FROM played_games
    WHERE total_runs + temp_f + wind_mph + bearing IS NOT NULL
), predicted AS (
    SELECT g.game_id, g.site_id, g.runs,
           avg(e.runs) FILTER (abs(g.temp_f - e.temp_f) <= 5 AND abs(g.wind_mph - e.wind_mph) <= 5
                               AND 180 - abs(180 - abs(g.bearing - e.bearing)) <= 22) AS by_weather,
           avg(e.runs) FILTER (month(g.date) = month(e.date)) AS by_month,
           by_weather + by_month IS NOT NULL AS scored
    FROM games g LEFT JOIN games e ON e.site_id = g.site_id AND e.date < g.date
    GROUP BY 1, 2, 3
)
SELECT site_id, count(*) AS games, count(*) FILTER (scored) AS scored_games,
       avg(abs(runs - by_weather)) FILTER (scored) AS similar_error,
       avg(abs(runs - by_month)) FILTER (scored) AS monthly_error
FROM predicted
GROUP BY site_id
