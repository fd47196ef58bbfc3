-- Each park with its first station.
SELECT *, split_part(rtrim(observation_stations[1], '/'), '/', -1) AS station_id FROM ballparks
