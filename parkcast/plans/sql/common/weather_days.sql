-- uses: weather_rows
SELECT DISTINCT * FROM weather_rows
