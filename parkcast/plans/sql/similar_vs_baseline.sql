-- uses: similarity_report, game_baseline_report
WITH cards AS (
    SELECT target_id, matched_game_count AS n, g.month,
           unnest(['runs', 'home_runs', 'game_time_minutes']) AS metric,
           unnest([s.runs, s.home_runs, s.game_time_minutes]) AS similar_mean,
           unnest([g.runs, g.home_runs, g.game_time_minutes]) AS month_mean
    FROM similarity_report s
    JOIN forecast_targets USING (target_id)
    LEFT JOIN ballparks b ON b.site_id = s.site_id
    LEFT JOIN game_baseline_report g
      ON g.site_id = s.site_id
     AND g.month_number = month(timezone(b.timezone, timezone('UTC', generated_at)))
), sized AS (
    SELECT *, abs(similar_mean - month_mean) AS gap,
           printf('%.1f', if(gap * 4 % 2 = 1, gap + 0.05, gap)) AS size
    FROM cards
)
SELECT target_id, metric, similar_mean, month_mean,
       if(n = 0, 'No similar games found',
          coalesce(regexp_replace(size, '\.0$', '') || if(metric = 'game_time_minutes', ' min', '')
                       || if(similar_mean >= month_mean, ' above ', ' below ')
                       || month || ' average',
                   'Compared with this month''s average') || ' from ' || n || ' similar games')
           AS description,
       coalesce(month || ' historical average', 'Historical average for this month') AS caption
FROM sized
