-- uses: complete_targets, pairs
WITH found AS (
    SELECT target_id, pairs.*
    FROM complete_targets, pairs
    WHERE abs(temp_f - high_temperature_f) <= 5
      AND abs(wind_mph - wind_speed_mph) <= 5
      AND 180 - abs(180 - abs(bearing - wind_direction_degrees)) <= 22
)
SELECT target_id, count(game_id) AS matched_game_count,
       printf('%.2f', avg(total_runs))::DOUBLE AS runs,
       printf('%.2f', avg(total_home_runs))::DOUBLE AS home_runs,
       printf('%.2f', avg(game_time_minutes))::DOUBLE AS game_time_minutes
FROM complete_targets LEFT JOIN found USING (target_id)
GROUP BY target_id
