WITH sides AS (
    SELECT game_id, site_id, date, game_time_minutes,
           date IS NOT NULL AND game_number IS NOT NULL AND home_team IS NOT NULL
               AND game_id > min(game_id) OVER (PARTITION BY date, game_number, home_team)
               AS repeated,
           unnest([visiting_score, home_score]) AS score,
           unnest([visiting_home_runs, home_home_runs]) AS home_runs,
           unnest([visiting_line_score, home_line_score]) AS line
    FROM gamestats
), checks AS (
    SELECT game_id, site_id, regexp_full_match(line, '(\d|\(\d+\)|x)+') AS well_formed,
           unnest(['no_site', 'no_date', 'no_outcome', 'home_runs', 'line_form', 'line_sum',
                   'repeat']) AS rule,
           unnest([
               site_id IS NULL,
               date IS NULL,
               score IS NULL OR home_runs IS NULL OR game_time_minutes IS NULL,
               home_runs > score,
               NOT well_formed,
               well_formed AND score != coalesce(list_sum(
                   [trim(x, '()')::HUGEINT FOR x IN regexp_extract_all(line, '\(\d+\)|\d')]), 0),
               repeated
           ]) AS broken
    FROM sides
)
SELECT DISTINCT game_id, rule, site_id FROM checks WHERE broken
