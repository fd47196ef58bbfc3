-- uses: log_records
WITH fields AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '-?\d+') THEN try_cast(x AS INT) END FOR x IN f] AS n
    FROM log_records
    WHERE len(f) <= 161
)
SELECT file_name, line_no,
       (SELECT min(site_id) FROM ballparks b WHERE b.park_id = f[17]) AS site_id,
       f[17] AS park_id,
       CASE WHEN regexp_full_match(f[1], ' *\d{4}[-/]\d+[-/]\d+ *')
            THEN try_strptime(trim(f[1]), ['%Y/%m/%d', '%Y-%m-%d'])::DATE END AS date,
       n[2] AS game_number, f[4] AS visiting_team, f[7] AS home_team,
       n[10] AS visiting_score, n[11] AS home_score,
       f[20] AS visiting_line_score, f[21] AS home_line_score,
       n[26] AS visiting_home_runs, n[54] AS home_home_runs,
       n[18] AS attendance, n[19] AS game_time_minutes,
       n[10] + n[11] AS total_runs, n[26] + n[54] AS total_home_runs
FROM fields
