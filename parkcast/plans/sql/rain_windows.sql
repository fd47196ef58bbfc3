-- uses: refresh_lists
WITH listed AS (
    SELECT refresh_id, site_id, unnest(hours) AS h, generate_subscripts(hours, 1) AS position
    FROM refresh_lists
), wet AS (
    SELECT *, h ->> 'startTime' AS start_time,
           round_even((h ->> '$.probabilityOfPrecipitation.value')::DOUBLE, 0)::INT AS chance,
           position - row_number() OVER (PARTITION BY refresh_id ORDER BY position) AS run
    FROM listed
    WHERE chance > 60
)
SELECT refresh_id, min(position)::INT AS first_position, site_id, count(*)::INT AS hours,
       first(CASE WHEN regexp_full_match(
                      start_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(Z|[+-]\d\d:\d\d)')
                  THEN timezone('UTC', try_cast(start_time AS TIMESTAMPTZ)) END ORDER BY position)
           AS starts_at,
       max(chance) AS peak_chance
FROM wet
GROUP BY refresh_id, site_id, run
