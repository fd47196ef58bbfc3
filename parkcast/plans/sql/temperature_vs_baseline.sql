-- uses: observation_context, observation_units, weather_baseline_report
WITH dated AS (
    SELECT refresh_id, c.site_id, temperature_f,
           month(timezone(b.timezone, timezone('UTC', coalesce(observed_at, fetched_at))))::INT
               AS month_number
    FROM observation_context c
    JOIN ballparks b USING (site_id)
    JOIN forecast_refreshes USING (refresh_id)
    LEFT JOIN observation_units USING (observation_id)
), compared AS (
    -- Only an odd multiple of 0.25 is an exact tie at one decimal.
    SELECT *, temperature_f - temperature AS gap,
           if(abs(gap) * 4 % 2 = 1, round(gap, 1), printf('%.1f', gap)::DOUBLE) AS d
    FROM dated LEFT JOIN weather_baseline_report USING (site_id, month_number)
)
SELECT refresh_id, site_id, month_number, temperature_f, temperature AS baseline_f,
       CASE WHEN d >= 0 THEN 'above' WHEN d < 0 THEN 'below' END AS trend,
       abs(floor(d + 0.5))::INT AS degrees,
       trend || ' ' || month || ' average' AS caption
FROM compared
