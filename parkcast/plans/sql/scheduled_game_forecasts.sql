-- uses: daily_forecasts
WITH days AS (
    SELECT site_id, try_cast(replace(date, '/', '-') AS DATE) AS date, count(*) AS games
    FROM game_dates
    WHERE regexp_full_match(game_dates.date, '\d{4}[-/]\d\d[-/]\d\d')
    GROUP BY 1, 2
)
SELECT d.*, refresh_id, temperature_f AS high_f, wind_speed_mph, wind_direction_degrees, summary
FROM days d
LEFT JOIN daily_forecasts f ON f.site_id = d.site_id AND f.date = d.date AND f.fetch_date < d.date
WHERE d.date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY d.site_id, d.date ORDER BY fetched_at DESC, refresh_id DESC) = 1
