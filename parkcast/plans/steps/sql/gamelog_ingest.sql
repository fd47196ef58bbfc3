-- uses: log_records, gamelog_typed_games
SELECT file_name, count(*) FILTER (len(f) <= 161) AS games,
       count(*) FILTER (len(f) > 161) AS rejected, min(date) AS date_min, max(date) AS date_max
FROM log_records LEFT JOIN gamelog_typed_games USING (file_name, line_no)
GROUP BY file_name
