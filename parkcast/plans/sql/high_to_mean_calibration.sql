-- uses: weather_days
WITH days AS (
    SELECT site_id, temp_f AS y, round(temperature_2m_max * 9 / 5 + 32, 1) AS x
    FROM weather_days
    WHERE x + y IS NOT NULL
), lines AS (
    SELECT site_id, count(*) AS days, regr_intercept(y, x) AS intercept,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope
    FROM days
    GROUP BY ROLLUP (site_id)
    HAVING site_id IS NULL OR (count(*) >= 20 AND slope IS NOT NULL)
)
SELECT target_id, t.site_id, if(l.site_id IS NULL, 'pooled', 'site') AS model,
       days AS training_days, intercept + slope * high_temperature_f AS expected_mean_f
FROM forecast_targets t JOIN lines l ON l.site_id = t.site_id OR l.site_id IS NULL
WHERE high_temperature_f IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY l.site_id NULLS LAST) = 1
