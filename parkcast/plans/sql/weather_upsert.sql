-- uses: archive_daily_weather
WITH sides AS (
    SELECT DISTINCT *, 0 AS side FROM gameday_weather
    UNION ALL BY NAME
    SELECT * EXCLUDE (response_id, entries), 1 AS side FROM archive_daily_weather
), merged AS (
    SELECT site_id, date, min(side) AS first_side, max(side) AS last_side,
           arg_max(COLUMNS(* EXCLUDE (site_id, date, side)), side)
    FROM sides
    GROUP BY site_id, date
), unchanged AS (
    SELECT * EXCLUDE (first_side, last_side) FROM merged INTERSECT SELECT * FROM gameday_weather
)
SELECT m.site_id, m.date,
       CASE WHEN last_side = 0 THEN 'kept'
            WHEN first_side = 1 THEN 'inserted'
            WHEN u.date IS NULL THEN 'updated'
            ELSE 'unchanged' END AS action,
       m.* EXCLUDE (site_id, date, first_side, last_side)
FROM merged m LEFT JOIN unchanged u ON u.site_id = m.site_id AND u.date = m.date
