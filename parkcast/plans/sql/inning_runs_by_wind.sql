-- uses: played_games
WITH lines AS (
    SELECT floor((bearing + 11.25) / 22.5)::INT % 16 AS sector,
           unnest([visiting_line_score, home_line_score]) AS line
    FROM played_games
    WHERE bearing IS NOT NULL
), halves AS (
    SELECT sector, regexp_extract_all(line, '\(\d+\)|\d|x') AS innings,
           generate_subscripts(innings, 1) AS place,
           try_cast(trim(unnest(innings), '()') AS BIGINT) AS scored
    FROM lines
    WHERE regexp_full_match(line, '(\d|\(\d+\)|x)+')
)
SELECT if(sector BETWEEN 6 AND 12, 'out', if(sector IN (5, 13), 'cross', 'in')) AS wind,
       least(place, 10)::INT AS inning, count(*) AS half_innings,
       count(*) FILTER (scored > 0) AS scoring_half_innings, sum(scored)::BIGINT AS runs
FROM halves
WHERE scored IS NOT NULL
GROUP BY 1, 2
