-- uses: weather_enrich
SELECT site_id, date, weather_code, weather_code_description FROM weather_enrich
