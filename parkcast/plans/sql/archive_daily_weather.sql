-- uses: archive_unnest
SELECT site_id, date, response_id, count(*) OVER (PARTITION BY site_id, date) AS entries,
       * EXCLUDE (site_id, date, response_id, fetched_at, entry_no)
FROM archive_unnest
QUALIFY row_number() OVER (
    PARTITION BY site_id, date ORDER BY fetched_at DESC, response_id DESC, entry_no DESC) = 1
