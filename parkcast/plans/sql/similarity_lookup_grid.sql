-- uses: pairs
WITH grid AS (
    SELECT high::INT AS high_temperature_f, speed::INT AS wind_speed_mph, wind_direction_degrees
    FROM range(20, 106) a (high), range(36) b (speed),
         unnest([0, 22, 45, 68, 90, 112, 135, 158, 180, 202, 225, 248, 270, 292, 315, 338])
             c (wind_direction_degrees)
), found AS (
    SELECT *
    FROM grid, pairs
    WHERE abs(temp_f - high_temperature_f) <= 5
      AND abs(wind_mph - wind_speed_mph) <= 5
      AND 180 - abs(180 - abs(bearing - wind_direction_degrees)) <= 22
)
SELECT high_temperature_f, wind_speed_mph, wind_direction_degrees,
       count(game_id) AS matched_game_count,
       printf('%.2f', avg(total_runs))::DOUBLE AS runs,
       printf('%.2f', avg(total_home_runs))::DOUBLE AS home_runs,
       printf('%.2f', avg(game_time_minutes))::DOUBLE AS game_time_minutes
FROM grid NATURAL LEFT JOIN found
GROUP BY 1, 2, 3
