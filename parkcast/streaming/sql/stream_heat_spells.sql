-- uses: observation_readings
WITH instants AS (
    SELECT station_id, observed_at, max(feels_like_f) AS peak,
           lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS previous_at
    FROM observation_readings
    WHERE feels_like_f > 90
    GROUP BY station_id, observed_at
), numbered AS (
    SELECT *, count(*) FILTER (observed_at >= previous_at + INTERVAL 2 HOUR)
                  OVER (PARTITION BY station_id ORDER BY observed_at) AS spell
    FROM instants
)
SELECT station_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(*) AS hot_instants, max(peak) AS peak_feels_like_f
FROM numbered
GROUP BY station_id, spell
