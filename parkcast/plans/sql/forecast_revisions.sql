-- uses: daily_forecasts
WITH steps AS (
    SELECT *, abs(temperature_f - lag(temperature_f) OVER (
               PARTITION BY site_id, date ORDER BY fetched_at, refresh_id)) AS step
    FROM daily_forecasts
)
SELECT site_id, date, count(*) AS forecasts,
       first(temperature_f ORDER BY fetched_at, refresh_id) AS first_high_f,
       last(temperature_f ORDER BY fetched_at, refresh_id) AS last_high_f,
       count(*) FILTER (step > 0) AS changes, max(step) AS largest_change_f
FROM steps
GROUP BY 1, 2
