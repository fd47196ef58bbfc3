-- uses: complete_targets, target_pairs
WITH steps AS (
    SELECT target_id, k::INT AS k, total_runs, total_home_runs,
           dt <= 5 + 2 * k AND ds <= 5 + k AND db <= 22 + 11 * k AS near
    FROM complete_targets LEFT JOIN (SELECT DISTINCT * FROM target_pairs) USING (target_id),
         range(11) s (k)
)
SELECT target_id, k AS last_round, count(*) FILTER (near) >= 30 AS reached,
       count(*) FILTER (near) AS games,
       avg(total_runs) FILTER (near) AS runs,
       avg(total_home_runs) FILTER (near) AS home_runs
FROM steps
GROUP BY target_id, k
HAVING reached OR k = 10
QUALIFY k = min(k) OVER (PARTITION BY target_id)
