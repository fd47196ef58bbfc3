-- uses: complete_targets, target_pairs
WITH counted AS (
    SELECT target_id, t.site_id, temperature_tolerance, speed_tolerance, bearing_tolerance,
           count(*) FILTER (dt <= temperature_tolerance AND ds <= speed_tolerance
                            AND db <= bearing_tolerance) AS found
    FROM complete_targets t LEFT JOIN target_pairs USING (target_id),
         unnest([3, 5, 10]) a (temperature_tolerance),
         unnest([3, 5, 10]) b (speed_tolerance),
         unnest([11, 22, 45]) c (bearing_tolerance)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT site_id, temperature_tolerance, speed_tolerance, bearing_tolerance, count(*) AS targets,
       count(*) FILTER (found > 0) AS targets_matched, sum(found)::BIGINT AS matches
FROM counted
GROUP BY 1, 2, 3, 4
