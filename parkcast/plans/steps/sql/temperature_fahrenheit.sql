-- uses: weather_enrich
SELECT site_id, date, COLUMNS('temperature') FROM weather_enrich
