-- uses: weather_rows
SELECT site_id, month_number::INT AS month_number,
       if(month_number = 0, 'All', monthname(min(date))) AS month,
       count(*) AS record_count,
       printf('%.2f', sum(temp_f::DECIMAL(18, 1))::DOUBLE / count(temp_f))::DOUBLE AS temperature,
       printf('%.2f', sum(wind_mph::DECIMAL(18, 1))::DOUBLE / count(wind_mph))::DOUBLE
           AS wind_speed,
       NULL::DOUBLE AS humidity
FROM (SELECT *, unnest([0, month(date)]) AS month_number FROM weather_rows)
GROUP BY site_id, month_number
