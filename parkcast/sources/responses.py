"""Parse stored JSON responses from the weather APIs: archive, observations and forecasts."""

import secrets
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    nvl2,
    when,
)

from parkcast.functions.times import instant
from parkcast.operators.columns import with_column_evaluated_once
from parkcast.schemas import WEATHER_MEASURES, to_ddl

OPTIONAL_MEASURES = {"wind_direction_10m_dominant"}

# Maps each measurement column to its JSON key in an observation body.
MEASUREMENTS = {
    "temperature_c": "temperature",
    "heat_index_c": "heatIndex",
    "wind_chill_c": "windChill",
    "humidity": "relativeHumidity",
    "wind_kmh": "windSpeed",
    "bearing": "windDirection",
}
OBSERVATION_FIELDS = {
    "timestamp": "string",
    "textDescription": "string",
    **dict.fromkeys(MEASUREMENTS.values(), "struct<value double>"),
}
PERIOD_FIELDS = {
    "name": "string",
    "startTime": "string",
    "isDaytime": "boolean",
    "temperature": "int",
    "windSpeed": "string",
    "windDirection": "string",
    "shortForecast": "string",
}
HOUR_FIELDS = {
    "startTime": "string",
    "shortForecast": "string",
    "probabilityOfPrecipitation": "struct<value double>",
}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The key is random so that a response body can't spoof the wrapper it is parsed in.
_WRAPPER_KEY = f"frame_{secrets.token_hex(8)}"


def parse_observations(observations: DataFrame) -> DataFrame:
    """Parse observations into metric measurements, flagging rows without a valid timestamp."""
    parsed = _with_section(observations, "body", "properties", OBSERVATION_FIELDS)
    parsed = with_column_evaluated_once(
        parsed, "observed_at", instant(col("properties.timestamp"))
    )
    is_missing_timestamp = isnull("observed_at")
    return parsed.select(
        "observation_id",
        "station_id",
        "fetched_at",
        "observed_at",
        col("properties.timestamp").alias("updated_at"),
        col("properties.textDescription").alias("description"),
        *(
            col(f"properties.{key}.value").alias(name)
            for name, key in MEASUREMENTS.items()
        ),
        when(is_missing_timestamp, _parse_problem("properties", "no valid time")).alias(
            "problem"
        ),
        when(is_missing_timestamp, col("body")).alias("body"),
    )


def parse_archive(
    responses: DataFrame, measures: Mapping[str, str] = WEATHER_MEASURES
) -> DataFrame:
    """Parse the `daily` arrays. Flag rows where a required one is missing or shorter than `time`."""
    array_fields = {
        name: f"array<{data_type}>"
        for name, data_type in {"time": "string", **measures}.items()
    }
    parsed = _with_section(responses, "body", "daily", array_fields)
    day_count = array_size("daily.time")
    required_measures = [name for name in measures if name not in OPTIONAL_MEASURES]
    is_complete = reduce(
        and_, (array_size(f"daily.{name}") >= day_count for name in required_measures)
    )
    is_invalid = ~is_complete.eqNullSafe(True)
    return parsed.withColumns(
        {
            "problem": when(
                is_invalid, _parse_problem("daily", "short or absent array")
            ),
            "body": when(is_invalid, col("body")),
        }
    )


def with_periods(refreshes: DataFrame) -> DataFrame:
    """Add half-day `periods`, null if parsing fails. Retain `forecast_body` only on failure."""
    return _with_period_list(refreshes, "forecast_body", "periods", PERIOD_FIELDS)


def with_hours(refreshes: DataFrame) -> DataFrame:
    """Add forecast `hours`, null if parsing fails. Retain `hourly_body` only on failure."""
    return _with_period_list(refreshes, "hourly_body", "hours", HOUR_FIELDS)


def _with_period_list(
    refreshes: DataFrame, body_col: str, output_col: str, fields: Mapping[str, str]
) -> DataFrame:
    section_fields = {"periods": f"array<struct<{to_ddl(fields)}>>"}
    periods = col("properties.periods")
    return (
        _with_section(refreshes, body_col, "properties", section_fields)
        .withColumns(
            {output_col: periods, body_col: when(periods.isNull(), col(body_col))}
        )
        .drop("properties")
    )


def _with_section(
    df: DataFrame, body_col: str, key: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse the JSON object under `key` into a struct column, null unless the whole body is valid.

    `from_json` returns partial results on error and ignores text after the closing brace. To detect
    both, the body is wrapped in an array and followed by a sentinel. It is a single complete
    document only if the record isn't corrupt and the sentinel is the second element.
    """
    wrapped_json = concat(
        lit(f'{{"{_WRAPPER_KEY}":['), body_col, lit(f',{{"{_WRAPPER_KEY}":true}}]}}')
    )
    element_type = f"struct<{key} struct<{to_ddl(fields)}>, {_WRAPPER_KEY} boolean>"
    schema = f"{_WRAPPER_KEY} array<{element_type}>, corrupt string"
    parsed = with_column_evaluated_once(
        df, key, from_json(wrapped_json, schema, _STRICT_JSON)
    )
    document, sentinel = (get(f"{key}.{_WRAPPER_KEY}", index) for index in range(2))
    is_valid = isnull(f"{key}.corrupt") & sentinel[_WRAPPER_KEY]
    return parsed.withColumn(key, when(is_valid, document[key]))


def _parse_problem(section_col: str, validation_error: str) -> Column:
    return nvl2(section_col, lit(validation_error), lit("unreadable body"))
