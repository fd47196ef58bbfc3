-- uses: refresh_lists, park_stations, corrected_readings
SELECT refresh_id, site_id, p.station_id, observation_id, observed_at,
       hours[1] ->> 'shortForecast' AS next_hour_summary,
       (hours[1] ->> '$.probabilityOfPrecipitation.value')::DOUBLE AS next_hour_rain_chance
FROM refresh_lists f
JOIN park_stations p USING (site_id)
ASOF LEFT JOIN corrected_readings r ON r.station_id = p.station_id AND r.observed_at <= f.fetched_at
