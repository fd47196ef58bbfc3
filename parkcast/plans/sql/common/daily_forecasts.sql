-- uses: period_rows
-- Each refresh's first daytime period with a high on each local date.
WITH dated AS (
    SELECT p.*,
           timezone(b.timezone, timezone('UTC', starts_at))::DATE AS date,
           timezone(b.timezone, timezone('UTC', fetched_at))::DATE AS fetch_date
    FROM period_rows p JOIN ballparks b USING (site_id)
    WHERE is_daytime AND starts_at IS NOT NULL AND temperature_f IS NOT NULL
)
SELECT * FROM dated QUALIFY position = min(position) OVER (PARTITION BY refresh_id, date)
