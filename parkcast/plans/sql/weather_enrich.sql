-- The lists are the WMO code names, the compass points and the 16 field-relative wind labels.
SELECT site_id, date, weather_code,
       coalesce(MAP {
           0: 'Clear sky', 1: 'Mainly clear', 2: 'Partly cloudy', 3: 'Overcast',
           45: 'Fog', 48: 'Depositing rime fog',
           51: 'Light drizzle', 53: 'Moderate drizzle', 55: 'Dense drizzle',
           56: 'Light freezing drizzle', 57: 'Dense freezing drizzle',
           61: 'Slight rain', 63: 'Moderate rain', 65: 'Heavy rain',
           66: 'Light freezing rain', 67: 'Heavy freezing rain',
           71: 'Slight snow fall', 73: 'Moderate snow fall', 75: 'Heavy snow fall',
           77: 'Snow grains',
           80: 'Slight rain showers', 81: 'Moderate rain showers', 82: 'Violent rain showers',
           85: 'Slight snow showers', 86: 'Heavy snow showers', 95: 'Thunderstorm',
           96: 'Thunderstorm with slight hail', 99: 'Thunderstorm with heavy hail'
       }[weather_code], 'Unknown') AS weather_code_description,
       temperature_2m_max,
       round(temperature_2m_max * 9 / 5 + 32, 1) AS temperature_2m_max_fahrenheit,
       temperature_2m_min,
       round(temperature_2m_min * 9 / 5 + 32, 1) AS temperature_2m_min_fahrenheit,
       temperature_2m_mean,
       round(temperature_2m_mean * 9 / 5 + 32, 1) AS temperature_2m_mean_fahrenheit,
       apparent_temperature_max,
       round(apparent_temperature_max * 9 / 5 + 32, 1) AS apparent_temperature_max_fahrenheit,
       apparent_temperature_min,
       round(apparent_temperature_min * 9 / 5 + 32, 1) AS apparent_temperature_min_fahrenheit,
       precipitation_sum, round(precipitation_sum / 25.4, 3) AS precipitation_sum_inches,
       rain_sum, round(rain_sum / 25.4, 3) AS rain_sum_inches,
       snowfall_sum, round(snowfall_sum / 2.54, 3) AS snowfall_sum_inches,
       precipitation_hours,
       windspeed_10m_max, round(windspeed_10m_max * 0.621371, 1) AS windspeed_10m_max_mph,
       windgusts_10m_max, round(windgusts_10m_max * 0.621371, 1) AS windgusts_10m_max_mph,
       wind_direction_10m_dominant,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW']
           [floor((wind_direction_10m_dominant + 22.5) / 45)::INT % 8 + 1]
           AS wind_direction_10m_dominant_cardinal,
       ['In from Left Center Field', 'In from Center', 'In from Right-Center Field',
        'In from Right Field', 'In from Right Field', 'Cross from Right Field Corner',
        'Out to Left Field', 'Out to Left Field', 'Out to Left Center Field',
        'Out to Dead Center Field', 'Out to Right Center Field', 'Out to Right Field',
        'Out to Right Field', 'Cross from Left Field Corner', 'In from Left Field',
        'In from Left Field'][floor((wind_direction_10m_dominant + 11.25) / 22.5)::INT % 16 + 1]
           AS wind_direction_10m_dominant_baseball
FROM gameday_weather
