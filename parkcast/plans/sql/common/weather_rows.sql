-- Every weather row with the three conditions that days are compared by.
SELECT *,
       round(temperature_2m_mean * 9 / 5 + 32, 1) AS temp_f,
       round(windspeed_10m_max * 0.621371, 1) AS wind_mph,
       wind_direction_10m_dominant AS bearing
FROM gameday_weather
