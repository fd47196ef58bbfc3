-- uses: csv_cells
-- The cleaned name and the type of every CSV column.
WITH RECURSIVE evidence AS (
    SELECT schema_name, table_name, position,
           trim(regexp_replace(
               lower(max(field) FILTER (line_no = 1)), '[^a-z0-9]+', '_', 'g'), '_') AS bare,
           bool_and(regexp_full_match(raw_text, '-?(0|[1-9]\d*)')
                    AND try_cast(raw_text AS BIGINT) IS NOT NULL)
               FILTER (raw_text IS NOT NULL) AS integers,
           bool_and(regexp_full_match(raw_text, '-?(0|[1-9]\d*)(\.\d+)?')) AS decimals,
           bool_and(lower(raw_text) IN ('true', 'false')) AS booleans
    FROM csv_cells
    GROUP BY ALL
), wanted AS (
    SELECT *, if(bare = '', 'column', if(regexp_matches(bare, '^\d'), 'col_' || bare, bare)) AS base
    FROM evidence
), named AS (
    SELECT schema_name, table_name, position, [base] AS names FROM wanted WHERE position = 1
    UNION ALL
    SELECT w.schema_name, w.table_name, w.position,
           list_append(n.names, [
               c FOR c IN [if(i = 1, base, base || '_' || i) FOR i IN range(1, w.position + 1)]
               IF NOT list_contains(n.names, c)][1])
    FROM named n
    JOIN wanted w ON (w.schema_name, w.table_name, w.position)
                   = (n.schema_name, n.table_name, n.position + 1)
)
SELECT schema_name, table_name, position, names[-1] AS column_name,
       CASE WHEN integers THEN 'bigint'
            WHEN decimals THEN 'double'
            WHEN booleans THEN 'boolean'
            WHEN column_name = 'date' OR ends_with(column_name, '_date') THEN 'date'
            WHEN regexp_matches(column_name, 'timestamp|datetime') THEN 'timestamp'
            ELSE 'string' END AS data_type
FROM named JOIN wanted USING (schema_name, table_name, position)
