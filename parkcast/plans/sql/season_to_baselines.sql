-- uses: gamelog_typed_games, gameday_weather_build
WITH games AS (
    SELECT site_id, month(date)::INT AS month_number, count(*) AS game_count,
           round(avg(total_runs), 2) AS runs, round(avg(total_home_runs), 2) AS home_runs,
           round(avg(game_time_minutes), 2) AS game_time_minutes
    FROM gamelog_typed_games
    WHERE site_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), converted AS (
    SELECT site_id, date[6:7]::INT AS month_number,
           round(temperature_2m_mean * 9 / 5 + 32, 1)::DECIMAL(18, 1) AS temp_f,
           round(windspeed_10m_max * 0.621371, 1)::DECIMAL(18, 1) AS wind_mph
    FROM gameday_weather_build
), weather AS (
    SELECT site_id, month_number, count(*) AS record_count,
           printf('%.2f', sum(temp_f)::DOUBLE / count(temp_f))::DOUBLE AS temperature,
           printf('%.2f', sum(wind_mph)::DOUBLE / count(wind_mph))::DOUBLE AS wind_speed
    FROM converted
    GROUP BY ALL
)
SELECT site_id, month_number, coalesce(game_count, 0) AS game_count,
       runs, home_runs, game_time_minutes,
       coalesce(record_count, 0) AS record_count, temperature, wind_speed
FROM games FULL JOIN weather USING (site_id, month_number)
