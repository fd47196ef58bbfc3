-- uses: readings
SELECT DISTINCT station_id, observed_at, temperature_c, humidity, wind_kmh, bearing FROM readings
