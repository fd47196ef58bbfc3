-- Each non-empty log line as a list of fields, null where empty or NULL.
WITH split AS (
    SELECT file_name, line_no, line,
           regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1) AS raw
    FROM gamelog_lines
    WHERE line != ''
)
SELECT file_name, line_no, line,
       [nullif(nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), ''), 'NULL') FOR x IN raw]
           AS f
FROM split
