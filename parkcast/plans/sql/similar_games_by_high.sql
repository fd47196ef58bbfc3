-- uses: complete_targets, pairs
SELECT target_id, t.site_id, count(game_id) AS matched_game_count,
       printf('%.2f', avg(total_runs))::DOUBLE AS runs,
       printf('%.2f', avg(total_home_runs))::DOUBLE AS home_runs,
       printf('%.2f', avg(game_time_minutes))::DOUBLE AS game_time_minutes
FROM complete_targets t
LEFT JOIN pairs p
  ON p.site_id = t.site_id
 AND abs(round(temperature_2m_max * 9 / 5 + 32, 1)::DECIMAL(12, 1) - high_temperature_f) <= 5
 AND abs(wind_mph::DECIMAL(12, 1) - wind_speed_mph) <= 5
 AND 180 - abs(180 - abs(bearing - wind_direction_degrees)) <= 22
GROUP BY ALL
