-- uses: daily_forecasts, archive_daily_weather
WITH scored AS (
    SELECT site_id, (date - fetch_date)::INT AS lead_days, temperature_f,
           round(temperature_2m_max * 9 / 5 + 32, 1) AS actual
    FROM daily_forecasts JOIN archive_daily_weather USING (site_id, date)
    WHERE actual IS NOT NULL
)
SELECT site_id, lead_days, count(*) AS forecasts, avg(temperature_f) AS mean_forecast_f,
       avg(actual) AS mean_actual_f, avg(abs(temperature_f - actual)) AS mean_abs_error_f,
       count(*) FILTER (abs(temperature_f - actual) <= 5) AS within_five
FROM scored
GROUP BY 1, 2
