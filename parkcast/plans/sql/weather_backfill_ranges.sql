-- uses: weather_days
WITH needed AS (
    SELECT site_id, date, count(*) AS games,
           date - lag(date) OVER (PARTITION BY site_id ORDER BY date) AS gap
    FROM gamestats LEFT JOIN weather_days USING (site_id, date)
    WHERE site_id IS NOT NULL AND date IS NOT NULL AND temp_f + wind_mph + bearing IS NULL
    GROUP BY site_id, date
), numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY site_id ORDER BY date) AS range_no
    FROM needed
)
SELECT site_id, min(date) AS start_date, max(date) AS end_date, count(*) AS needed_days,
       sum(games)::BIGINT AS games
FROM numbered
GROUP BY site_id, range_no
