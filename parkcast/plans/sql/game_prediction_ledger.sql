-- uses: gamelog_typed_games, complete_targets, similar_vs_baseline
WITH logged AS (
    SELECT * FROM gamelog_typed_games
    WHERE date IS NOT NULL AND game_number IS NOT NULL AND home_team IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, game_number, home_team ORDER BY file_name DESC, line_no DESC) = 1
), results AS (
    SELECT date, game_number, home_team, site_id,
           unnest(['runs', 'home_runs', 'game_time_minutes']) AS metric,
           unnest([total_runs, total_home_runs, game_time_minutes]) AS actual
    FROM logged
), dated AS (
    SELECT site_id, target_id, generated_at,
           timezone(b.timezone, try_cast(forecast_date AS TIMESTAMPTZ))::DATE AS date,
           timezone(b.timezone, timezone('UTC', generated_at))::DATE AS made_on
    FROM complete_targets JOIN ballparks b USING (site_id)
    WHERE regexp_full_match(
        forecast_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
), chosen AS (
    SELECT site_id, date, arg_max(target_id, (generated_at, target_id)) AS target_id
    FROM dated WHERE made_on <= date GROUP BY ALL
)
SELECT date, game_number, home_team, metric, site_id, target_id, actual, similar_mean, month_mean,
       CASE WHEN target_id IS NULL THEN 'no_forecast'
            WHEN actual + similar_mean + month_mean IS NULL THEN 'unscored'
            WHEN least(actual, similar_mean) >= month_mean
              OR greatest(actual, similar_mean) < month_mean THEN 'right'
            ELSE 'wrong' END AS verdict
FROM results
LEFT JOIN chosen USING (site_id, date)
LEFT JOIN similar_vs_baseline USING (target_id, metric)
