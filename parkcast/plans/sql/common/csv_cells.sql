-- Every field of every CSV line, headers included.
WITH split AS (
    SELECT *, regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1) AS raw FROM csv_lines
), cells AS (
    SELECT schema_name, table_name, file_name, line_no,
           generate_subscripts(raw, 1)::INT AS position, unnest(raw) AS x
    FROM split
)
SELECT * EXCLUDE (x),
       if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x) AS field,
       CASE WHEN line_no > 1 THEN nullif(nullif(field, ''), 'NULL') END AS raw_text
FROM cells
