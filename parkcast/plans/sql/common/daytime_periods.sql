-- uses: period_rows
WITH followed AS (
    SELECT *,
           lead(CASE WHEN is_daytime IS NOT TRUE THEN temperature_f END)
               OVER (PARTITION BY refresh_id ORDER BY position) AS night_f
    FROM period_rows
)
SELECT *,
       coalesce(night_f, temperature_f) AS low_f,
       row_number() OVER (PARTITION BY refresh_id ORDER BY position)::INT AS day_no
FROM followed
WHERE is_daytime
