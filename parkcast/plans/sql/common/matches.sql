-- uses: target_pairs
SELECT * FROM target_pairs WHERE dt <= 5 AND ds <= 5 AND db <= 22
