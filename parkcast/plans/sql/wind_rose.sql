-- uses: weather_days
WITH sectors AS (
    SELECT site_id, month(date)::INT AS month_number, floor((bearing + 22.5) / 45)::INT % 8 AS i,
           count(*) AS days, avg(wind_mph) AS mean_wind_mph
    FROM weather_days
    WHERE bearing IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, month_number, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][i + 1] AS sector, days,
       days / sum(days) OVER month AS share, mean_wind_mph,
       row_number() OVER (month ORDER BY days DESC, i) = 1 AS prevailing
FROM sectors
WINDOW month AS (PARTITION BY site_id, month_number)
