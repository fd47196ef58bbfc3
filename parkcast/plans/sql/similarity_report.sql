-- uses: complete_targets, matches
SELECT target_id, t.site_id, high_temperature_f, wind_speed_mph, wind_direction_degrees,
       count(game_id) AS matched_game_count,
       printf('%.2f', avg(total_runs))::DOUBLE AS runs,
       printf('%.2f', avg(total_home_runs))::DOUBLE AS home_runs,
       printf('%.2f', avg(game_time_minutes))::DOUBLE AS game_time_minutes
FROM complete_targets t LEFT JOIN matches USING (target_id)
GROUP BY ALL
