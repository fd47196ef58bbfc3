-- uses: weather_enrich
SELECT * FROM weather_enrich
