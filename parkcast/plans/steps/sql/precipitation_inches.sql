-- uses: weather_enrich
SELECT site_id, date, COLUMNS('precipitation_sum|rain_sum') FROM weather_enrich
