-- uses: readings
SELECT * EXCLUDE (fetched_at, updated_at) FROM readings
