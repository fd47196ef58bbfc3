-- uses: weather_enrich
SELECT site_id, date, COLUMNS('windspeed|windgusts') FROM weather_enrich
