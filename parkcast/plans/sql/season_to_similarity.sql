-- uses: games_upsert, weather_upsert, complete_targets
WITH merged AS (
    SELECT *, home_score + visiting_score AS r, home_home_runs + visiting_home_runs AS hr
    FROM games_upsert
), months AS (
    SELECT site_id, month(date) AS month_number, round(avg(r), 2) AS month_runs,
           round(avg(hr), 2) AS month_home_runs, round(avg(game_time_minutes), 2) AS month_minutes
    FROM merged GROUP BY ALL
), played AS (
    SELECT g.*, round(temperature_2m_mean * 9 / 5 + 32, 1)::DECIMAL(12, 1) AS temp_f,
           round(windspeed_10m_max * 0.621371, 1)::DECIMAL(12, 1) AS wind_mph,
           wind_direction_10m_dominant AS bearing
    FROM merged g JOIN weather_upsert USING (site_id, date)
), answers AS (
    SELECT target_id, t.site_id, generated_at, count(date) AS matched_game_count,
           count(*) FILTER (action = 'inserted') AS new_game_count, max(date) AS latest_match_date,
           printf('%.2f', avg(r))::DOUBLE AS runs, printf('%.2f', avg(hr))::DOUBLE AS home_runs,
           printf('%.2f', avg(game_time_minutes))::DOUBLE AS game_time_minutes
    FROM complete_targets t
    LEFT JOIN played p
      ON p.site_id = t.site_id AND abs(temp_f - high_temperature_f) <= 5
     AND abs(wind_mph - wind_speed_mph) <= 5
     AND 180 - abs(180 - abs(bearing - wind_direction_degrees)) <= 22
    GROUP BY ALL
)
SELECT a.* EXCLUDE (generated_at), month_runs, month_home_runs, month_minutes
FROM answers a
LEFT JOIN ballparks b ON b.site_id = a.site_id
LEFT JOIN months m
  ON m.site_id = a.site_id
 AND month_number = month(timezone(b.timezone, timezone('UTC', generated_at)))
