-- uses: current_conditions_report
SELECT c.site_id, month(timezone(b.timezone, timezone('UTC', fetched_at)))::INT AS month_number,
       count(*) AS reports,
       count(*) FILTER (comfort = 'Excellent') AS excellent,
       count(*) FILTER (comfort = 'Good') AS good,
       count(*) FILTER (comfort = 'Fair') AS fair,
       count(*) FILTER (comfort = 'Rough') AS rough,
       avg(feels_like_f) AS mean_feels_like_f
FROM current_conditions_report c
JOIN ballparks b USING (site_id)
JOIN forecast_refreshes USING (refresh_id)
GROUP BY 1, 2
