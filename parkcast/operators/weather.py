"""Convert daily weather to US units and add descriptive labels."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from parkcast.functions import units, wind
from parkcast.functions.conditions import code_description
from parkcast.functions.rounding import half_even
from parkcast.schemas import WEATHER_MEASURES

PARK_DAY_KEY = ["site_id", "date"]
CONDITION_COLUMNS = ["temp_f", "wind_mph", "bearing"]
MEAN_TEMPERATURE = "temperature_2m_mean"
WIND_SPEED = "windspeed_10m_max"
BEARING = "wind_direction_10m_dominant"
DEFAULT_CENTER_FIELD_BEARING = 22.5


def daily_fahrenheit(celsius: Column) -> Column:
    """Convert a daily temperature to Fahrenheit, rounded to one decimal."""
    return half_even(units.fahrenheit(celsius), 1)


def daily_mph(kmh: Column) -> Column:
    """Convert a daily wind speed to mph, rounded to one decimal."""
    return half_even(units.mph(kmh), 1)


def rain_inches(millimetres: Column) -> Column:
    """Convert daily rainfall to inches, rounded to three decimals."""
    return half_even(units.mm_to_inches(millimetres), 3)


def snow_inches(centimetres: Column) -> Column:
    """Convert daily snowfall to inches, rounded to three decimals."""
    return half_even(units.cm_to_inches(centimetres), 3)


def enrich(
    weather: DataFrame,
    source_cols: Collection[str] = WEATHER_MEASURES,
    field_labels: Sequence[str] = wind.FIELD_LABELS,
) -> DataFrame:
    """Insert US-unit and label columns right after each of the `source_cols` present.

    Derived columns are named after their source, e.g. `rain_sum_inches`. This is idempotent.
    `field_labels` overrides the 16 wind sector labels for a field with a different orientation.
    """
    derivations: dict[str, dict[str, Callable[[Column], Column]]] = {
        "weather_code": {"description": code_description},
        **{
            name: {"fahrenheit": daily_fahrenheit}
            for name in source_cols
            if "temperature" in name
        },
        "precipitation_sum": {"inches": rain_inches},
        "rain_sum": {"inches": rain_inches},
        "snowfall_sum": {"inches": snow_inches},
        WIND_SPEED: {"mph": daily_mph},
        "windgusts_10m_max": {"mph": daily_mph},
        BEARING: {
            "cardinal": wind.compass_sector,
            "baseball": partial(wind.field_sector, labels=field_labels),
        },
    }
    columns: dict[str, Column] = {}
    for name in weather.columns:
        source = columns.setdefault(name, weather[name])
        if name in source_cols:
            for suffix, derive in derivations.get(name, {}).items():
                columns[f"{name}_{suffix}"] = derive(source).alias(f"{name}_{suffix}")
    return weather.select(*columns.values())


def with_field_wind(weather: DataFrame, orientations: DataFrame) -> DataFrame:
    """Add the park's `center_field_bearing` and the `field_wind` label relative to it.

    Parks with no known orientation have `oriented` set to false and use the default bearing,
    which the shared labels assume.
    """
    field_bearing = coalesce("center_field_bearing", lit(DEFAULT_CENTER_FIELD_BEARING))
    return weather.join(orientations, "site_id", "left").withColumns(
        {
            "field_wind": wind.field_sector(
                col(BEARING) - field_bearing + DEFAULT_CENTER_FIELD_BEARING
            ),
            "oriented": isnotnull("center_field_bearing"),
            "center_field_bearing": field_bearing,
        }
    )


def with_conditions(
    weather: DataFrame, temperature_col: str = MEAN_TEMPERATURE
) -> DataFrame:
    """Add the `CONDITION_COLUMNS` used to compare days; `temp_f` comes from `temperature_col`."""
    return weather.withColumns(
        {
            "temp_f": daily_fahrenheit(col(temperature_col)),
            "wind_mph": daily_mph(col(WIND_SPEED)),
            "bearing": col(BEARING),
        }
    )


def weather_days(
    weather: DataFrame, temperature_col: str = MEAN_TEMPERATURE
) -> DataFrame:
    """Deduplicate to one row per park and day, with `CONDITION_COLUMNS` and a `copies` row count.

    The input repeats a day's row for each scheduled game, so a doubleheader has two copies.
    """
    measure_cols = [
        *(name for name in weather.columns if name in WEATHER_MEASURES),
        *CONDITION_COLUMNS,
    ]
    # Convert before aggregating so that downstream filters see the conditions as plain columns.
    grouped = with_conditions(weather, temperature_col).groupBy(PARK_DAY_KEY)
    return grouped.agg(count("*"), *map(F.max, measure_cols)).toDF(
        *PARK_DAY_KEY, "copies", *measure_cols
    )
