-- uses: observation_readings
SELECT observation_id, feels_like_f, heat_index_f, wind_chill_f FROM observation_readings
