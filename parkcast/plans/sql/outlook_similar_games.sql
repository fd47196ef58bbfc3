-- uses: daytime_periods, pairs
SELECT refresh_id, day_no, t.site_id, temperature_f AS high_temperature_f,
       wind_speed_mph, wind_direction_degrees,
       CASE WHEN temperature_f + wind_speed_mph + wind_direction_degrees IS NOT NULL
            THEN count(game_id) END AS matched_game_count,
       printf('%.2f', avg(total_runs))::DOUBLE AS runs,
       printf('%.2f', avg(total_home_runs))::DOUBLE AS home_runs,
       printf('%.2f', avg(game_time_minutes))::DOUBLE AS game_time_minutes
FROM daytime_periods t
LEFT JOIN pairs p
  ON p.site_id = t.site_id
 AND abs(temp_f - temperature_f) <= 5
 AND abs(wind_mph - wind_speed_mph) <= 5
 AND 180 - abs(180 - abs(bearing - wind_direction_degrees)) <= 22
WHERE day_no <= 3
GROUP BY 1, 2, 3, 4, 5, 6
