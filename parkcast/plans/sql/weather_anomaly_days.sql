-- uses: weather_days
SELECT site_id, date, measure, value, avg(value) OVER month AS month_mean,
       (value - avg(value) OVER month) / stddev_samp(value) OVER month AS z_score
FROM (
    SELECT site_id, date, unnest(['temp_f', 'wind_mph']) AS measure,
           unnest([temp_f, wind_mph]) AS value
    FROM weather_days
)
WINDOW month AS (PARTITION BY site_id, month(date), measure)
QUALIFY count(value) OVER month >= 10
    AND min(value) OVER month < max(value) OVER month
    AND abs(z_score) > 2
