-- uses: weather_enrich
SELECT site_id, date, wind_direction_10m_dominant, wind_direction_10m_dominant_baseball
FROM weather_enrich
