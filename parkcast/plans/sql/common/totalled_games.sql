SELECT *,
       home_score + visiting_score AS total_runs,
       home_home_runs + visiting_home_runs AS total_home_runs
FROM gamestats
