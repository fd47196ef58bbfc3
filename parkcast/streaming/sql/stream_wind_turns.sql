-- uses: corrected_readings
WITH winds AS (
    SELECT *, floor((bearing + 11.25) / 22.5)::INT % 16 AS sector,
           if(sector BETWEEN 6 AND 12, 'out', 'in') AS wind
    FROM corrected_readings
    WHERE wind_kmh > 0 AND sector NOT IN (5, 13)
)
SELECT station_id, observed_at, lag(observed_at) OVER in_order AS previous_at, wind, wind_kmh
FROM winds
WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
QUALIFY wind != lag(wind) OVER in_order AND previous_at >= observed_at - INTERVAL 2 HOUR
