-- uses: totalled_games
SELECT game_id, total_runs, total_home_runs FROM totalled_games
