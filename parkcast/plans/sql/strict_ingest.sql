-- uses: log_records, gameday_weather_build, today_forecast_report
WITH judged AS (
    SELECT 'game_log' AS kind, file_name AS unit, line_no, l.line != '' AS counts,
           if(len(f) > 161, 'long_record', NULL) AS fault
    FROM gamelog_lines l LEFT JOIN log_records USING (file_name, line_no)
    UNION ALL
    SELECT 'schedule', site_id::VARCHAR, line_no, s.date != '',
           if(s.date != '' AND w.date IS NULL, 'no_weather', NULL)
    FROM game_dates s LEFT JOIN gameday_weather_build w USING (site_id, line_no)
    UNION ALL
    SELECT 'forecast', refresh_id::VARCHAR, NULL, true,
           CASE WHEN t.site_id IS NULL THEN 'unusable'
                WHEN high_temperature_f IS NULL OR wind_speed_mph IS NULL
                  OR wind_direction_degrees IS NULL THEN 'incomplete' END
    FROM forecast_refreshes LEFT JOIN today_forecast_report t USING (refresh_id)
)
SELECT kind, unit,
       coalesce(max(fault),
                if(kind = 'schedule' AND count(*) FILTER (counts) = 0, 'no_dates', 'accepted'))
           AS status,
       count(*) FILTER (counts) AS records, count(fault) AS faults,
       min(line_no) FILTER (fault IS NOT NULL) AS first_fault_line,
       if(status = 'accepted', records, 0) AS published_rows
FROM judged
GROUP BY kind, unit
