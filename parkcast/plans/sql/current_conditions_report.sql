-- uses: observation_context, observation_readings, readings, refresh_lists
WITH scored AS (
    SELECT refresh_id, c.site_id, next_hour_summary, r.updated_at, n.*,
           coalesce(round_even(next_hour_rain_chance, 0), 0)::INT AS rain,
           100 - CASE WHEN temperature_f < 45 OR temperature_f > 90 THEN 30
                      WHEN temperature_f < 55 OR temperature_f > 84 THEN 15 ELSE 0 END
               - CASE WHEN humidity_percent > 80 THEN 20
                      WHEN humidity_percent > 65 THEN 10 ELSE 0 END
               - CASE WHEN rain > 60 THEN 25 WHEN rain > 30 THEN 10 ELSE 0 END AS score
    FROM observation_context c
    JOIN refresh_lists USING (refresh_id)
    JOIN observation_readings n USING (observation_id)
    JOIN readings r USING (observation_id)
    WHERE periods IS NOT NULL AND hours IS NOT NULL
)
SELECT refresh_id, site_id, station_id, updated_at,
       coalesce(nullif(description, ''), next_hour_summary) AS summary,
       temperature_f, feels_like_f, heat_index_f, wind_chill_f, humidity_percent,
       rain AS rain_chance_percent,
       CASE WHEN temperature_f IS NULL OR humidity_percent IS NULL THEN 'Fair'
            WHEN score >= 85 THEN 'Excellent'
            WHEN score >= 65 THEN 'Good'
            WHEN score >= 45 THEN 'Fair'
            ELSE 'Rough' END AS comfort,
       wind_speed_mph, wind_cardinal, wind_label
FROM scored
