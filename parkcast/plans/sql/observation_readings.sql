-- uses: readings, observation_units
SELECT observation_id, station_id, observed_at, description, temperature_f,
       coalesce(nullif(u.heat_index_f, 0), nullif(u.wind_chill_f, 0), temperature_f)
           AS feels_like_f,
       coalesce(u.heat_index_f, feels_like_f) AS heat_index_f,
       coalesce(u.wind_chill_f, feels_like_f) AS wind_chill_f,
       humidity_percent, wind_speed_mph,
       coalesce(['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW']
                [round_even(bearing / 45, 0)::INT % 8 + 1], 'Variable') AS wind_cardinal,
       coalesce(wind_speed_mph || ' mph ', 'Calm ') || wind_cardinal AS wind_label
FROM readings JOIN observation_units u USING (observation_id)
