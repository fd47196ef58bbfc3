-- uses: refresh_lists, daytime_periods
SELECT refresh_id, f.site_id, start_time AS forecast_date, p.name AS period_name, summary,
       temperature_f AS high_temperature_f, wind_speed_mph,
       wind_direction AS wind_direction_cardinal, wind_direction_degrees
FROM refresh_lists f
JOIN ballparks b USING (site_id)
LEFT JOIN daytime_periods p USING (refresh_id)
WHERE periods IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY refresh_id
    ORDER BY timezone(b.timezone, timezone('UTC', starts_at))::DATE
                 IS DISTINCT FROM timezone(b.timezone, timezone('UTC', f.fetched_at))::DATE,
             position) = 1
