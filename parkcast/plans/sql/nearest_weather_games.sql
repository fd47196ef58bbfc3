-- uses: target_pairs
SELECT target_id,
       row_number() OVER (
           PARTITION BY target_id
           ORDER BY 484 * (dt * dt + ds * ds) + 25 * db * db, date DESC, game_id)::INT AS position,
       game_id, date, sqrt((dt / 5) ** 2 + (ds / 5) ** 2 + (db / 22) ** 2) AS distance, total_runs
FROM (SELECT DISTINCT * FROM target_pairs WHERE dt + ds + db IS NOT NULL)
QUALIFY position <= 10
