-- uses: complete_targets, pairs
-- Every target with every pair of its park, and their exact differences.
SELECT target_id, site_id, game_id, date, temp_f, wind_mph, bearing,
       total_runs, total_home_runs, game_time_minutes,
       abs(temp_f::DECIMAL(12, 1) - high_temperature_f) AS dt,
       abs(wind_mph::DECIMAL(12, 1) - wind_speed_mph) AS ds,
       180 - abs(180 - abs(bearing - wind_direction_degrees)) AS db
FROM complete_targets JOIN pairs USING (site_id)
