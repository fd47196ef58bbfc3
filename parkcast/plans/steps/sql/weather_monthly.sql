-- uses: weather_rows
SELECT month(date)::INT AS month_number, monthname(date) AS month, count(*) AS record_count,
       printf('%.2f', sum(temp_f::DECIMAL(18, 1))::DOUBLE / count(temp_f))::DOUBLE AS temperature,
       printf('%.2f', sum(wind_mph::DECIMAL(18, 1))::DOUBLE / count(wind_mph))::DOUBLE
           AS wind_speed,
       NULL::DOUBLE AS humidity
FROM weather_rows
GROUP BY 1, 2
