-- uses: readings, refresh_lists, usable_responses
WITH bodies (feed, fetched_at, body, usable) AS (
    SELECT 'observation', fetched_at, body, observation_id IN (SELECT observation_id FROM readings)
    FROM (SELECT DISTINCT * FROM station_observations)
    UNION ALL
    SELECT unnest(['forecast', 'hourly']), f.fetched_at, unnest([forecast_body, hourly_body]),
           unnest([periods IS NOT NULL, hours IS NOT NULL])
    FROM forecast_refreshes f JOIN refresh_lists USING (refresh_id)
    UNION ALL
    SELECT 'archive', fetched_at, body, response_id IN (SELECT response_id FROM usable_responses)
    FROM archive_responses
)
SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS responses,
       count(*) FILTER (usable) AS usable_bodies,
       count(*) FILTER (coalesce(body, '') = '') AS empty_bodies,
       responses - usable_bodies - empty_bodies AS broken_bodies
FROM bodies
GROUP BY 1, 2
