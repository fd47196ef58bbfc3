WITH days AS (
    SELECT site_id, coalesce(date, '') = '' AS blank,
           CASE WHEN regexp_full_match(date, '\d{4}[-/]\d\d[-/]\d\d')
                THEN try_cast(replace(date, '/', '-') AS DATE) END AS day
    FROM game_dates
)
SELECT site_id, min(day) AS start_date, max(day) AS end_date,
       count(day) AS game_rows, count(DISTINCT day) AS game_days,
       count(*) FILTER (blank) AS blank_rows,
       count(*) - game_rows - blank_rows AS bad_rows
FROM days
GROUP BY site_id
