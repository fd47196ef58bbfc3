-- uses: park_stations, observation_readings
SELECT site_id, station_id, observation_id, observed_at, temperature_f, feels_like_f,
       humidity_percent, wind_label
FROM park_stations JOIN observation_readings USING (station_id)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY observed_at DESC, observation_id DESC) = 1
