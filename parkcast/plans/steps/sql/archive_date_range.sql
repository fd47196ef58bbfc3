-- uses: archive_request_spans
SELECT site_id, start_date, end_date FROM archive_request_spans WHERE start_date IS NOT NULL
