-- uses: gamelog_typed_games
WITH logged AS (
    SELECT site_id, date, count(DISTINCT (game_number, home_team)) AS n
    FROM gamelog_typed_games
    GROUP BY ALL
), scheduled AS (
    SELECT site_id, try_strptime(trim(date), ['%Y/%m/%d', '%Y-%m-%d'])::DATE AS date, count(*) AS n
    FROM game_dates
    WHERE regexp_full_match(game_dates.date, ' *\d{4}[-/]\d+[-/]\d+ *')
    GROUP BY 1, 2
)
SELECT site_id, date, coalesce(logged.n, 0) AS logged_games,
       coalesce(scheduled.n, 0) AS scheduled_games,
       CASE WHEN scheduled_games = 0 THEN 'not_scheduled'
            WHEN logged_games = 0 THEN 'not_logged'
            ELSE 'count_differs' END AS status
FROM logged FULL JOIN scheduled USING (site_id, date)
WHERE site_id IS NOT NULL AND date IS NOT NULL AND logged_games != scheduled_games
