"""Weather descriptions: condition names, feels-like temperature, comfort and wind labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    nullif,
    nullifzero,
    try_element_at,
    when,
)

# WMO weather interpretation codes and their descriptions.
WEATHER_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Light freezing drizzle",
    57: "Dense freezing drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Light freezing rain",
    67: "Heavy freezing rain",
    71: "Slight snow fall",
    73: "Moderate snow fall",
    75: "Heavy snow fall",
    77: "Snow grains",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}

# Spectator comfort thresholds (Fahrenheit and percent).
COLD_F, COOL_F, WARM_F, HOT_F = 45, 55, 84, 90
HUMID, MUGGY = 65, 80
RAIN_POSSIBLE, RAIN_LIKELY = 30, 60


def code_description(code: Column) -> Column:
    """Look up a weather code (an integer or its exact string form), defaulting to 'Unknown'."""
    descriptions = map_from_arrays(
        lit([str(wmo_code) for wmo_code in WEATHER_CODES]),
        lit(list(WEATHER_CODES.values())),
    )
    return coalesce(try_element_at(descriptions, code.cast("string")), lit("Unknown"))


def feels_like(
    temperature_f: Column, heat_index_f: Column, wind_chill_f: Column
) -> Column:
    """Coalesce heat index, wind chill and temperature, treating an index of 0 as missing."""
    return coalesce(nullifzero(heat_index_f), nullifzero(wind_chill_f), temperature_f)


def comfort(temperature_f: Column, humidity: Column, rain_chance: Column) -> Column:
    """Rate conditions from 'Excellent' to 'Rough'. Return 'Fair' if any input is null."""
    penalty = (
        _penalty(~temperature_f.between(COOL_F, WARM_F), 15)
        + _penalty(~temperature_f.between(COLD_F, HOT_F), 15)
        + _penalty(humidity > HUMID, 10)
        + _penalty(humidity > MUGGY, 10)
        + _penalty(rain_chance > RAIN_POSSIBLE, 10)
        + _penalty(rain_chance > RAIN_LIKELY, 15)
    )
    return (
        when(penalty <= 15, "Excellent")
        .when(penalty <= 35, "Good")
        .when(penalty > 55, "Rough")
        .otherwise("Fair")
    )


def wind_label(speed_mph: Column, cardinal: Column) -> Column:
    """Format a wind label like '9 mph SW', or 'Calm SW' if the speed is null."""
    speed_label = concat(speed_mph.cast("string"), lit(" mph"))
    return concat_ws(" ", coalesce(speed_label, lit("Calm")), cardinal)


def condition_summary(observed: Column, next_hour: Column) -> Column:
    """Return the observed condition, falling back to the next hour's forecast if null or empty."""
    return coalesce(nullif(observed, lit("")), next_hour)


def _penalty(exceeded: Column, points: int) -> Column:
    return exceeded.cast("int") * points
