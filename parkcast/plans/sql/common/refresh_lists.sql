-- Each refresh with its two lists of periods, null where a body isn't readable.
WITH bodies AS (
    SELECT refresh_id, site_id, fetched_at,
           try_cast(forecast_body AS JSON) -> '$.properties.periods' AS half_days,
           try_cast(hourly_body AS JSON) -> '$.properties.periods' AS hourly
    FROM forecast_refreshes
)
SELECT refresh_id, site_id, fetched_at,
       CASE WHEN json_type(half_days) = 'ARRAY' THEN half_days::JSON[] END AS periods,
       CASE WHEN json_type(hourly) = 'ARRAY' THEN hourly::JSON[] END AS hours
FROM bodies
