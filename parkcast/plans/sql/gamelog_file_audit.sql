-- uses: log_records
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (l.line = '') AS empty_lines,
       count(*) FILTER (len(f) = 161) AS complete_records,
       count(*) FILTER (len(f) < 161) AS short_records,
       count(*) FILTER (len(f) > 161) AS long_records,
       coalesce(sum(161 - len(f)) FILTER (len(f) < 161), 0)::BIGINT AS padded_fields,
       count(r.line) - count(DISTINCT r.line) AS repeated_records
FROM gamelog_lines l LEFT JOIN log_records r USING (file_name, line_no)
GROUP BY file_name
