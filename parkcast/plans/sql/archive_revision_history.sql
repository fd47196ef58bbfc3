-- uses: archive_unnest
WITH fetches AS (
    SELECT *, (temperature_2m_mean, windspeed_10m_max, wind_direction_10m_dominant) AS state
    FROM archive_unnest
    QUALIFY row_number() OVER (
        PARTITION BY site_id, date, fetched_at ORDER BY response_id DESC, entry_no DESC) = 1
), changes AS (
    SELECT *
    FROM fetches
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY site_id, date ORDER BY fetched_at)
)
SELECT site_id, date, (row_number() OVER in_order)::INT AS version,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to,
       temperature_2m_mean, windspeed_10m_max, wind_direction_10m_dominant
FROM changes
WINDOW in_order AS (PARTITION BY site_id, date ORDER BY fetched_at)
