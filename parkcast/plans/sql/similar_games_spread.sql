-- uses: complete_targets, matches
WITH totals AS (
    SELECT target_id, list(total_runs ORDER BY total_runs) AS runs
    FROM (SELECT DISTINCT * FROM matches WHERE total_runs IS NOT NULL)
    GROUP BY target_id
)
SELECT target_id, coalesce(len(runs), 0) AS games, list_avg(runs) AS mean_runs,
       list_stddev_samp(runs) / sqrt(games) AS standard_error,
       runs[1] AS min_runs,
       runs[ceil(0.25 * games)::INT] AS q1_runs,
       runs[ceil(0.5 * games)::INT] AS median_runs,
       runs[ceil(0.75 * games)::INT] AS q3_runs,
       runs[-1] AS max_runs
FROM complete_targets LEFT JOIN totals USING (target_id)
