-- uses: game_baseline_report
SELECT * FROM game_baseline_report
