"""Build the six nested report types and flatten reports back into columns.

Each row is one document. The leading columns identify it; the rest follow the schema that pages
and other consumers load.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from parkcast.functions.outcomes import OUTCOMES
from parkcast.functions.times import format_iso_timestamp
from parkcast.operators.baselines import ALL_MONTHS
from parkcast.operators.forecasts import LOCATION_COLUMNS, TODAY_COLUMNS
from parkcast.operators.groups import join_aggregated, collect_ordered_list
from parkcast.operators.profile import SERIES
from parkcast.operators.similarity import QUERY_KEY
from parkcast.operators.tolerance import DEFAULT_TOLERANCE, DELTA_COLUMNS, Tolerance
from parkcast.schemas import INPUT_TABLES, to_ddl

SCHEMA_VERSION = 1
# Data provider attribution for live documents.
PROVIDER = {
    "name": "National Weather Service",
    "providerUrl": "https://api.weather.gov",
}
GAMES_TABLE = "raw.gamestats"
WEATHER_TABLE = "raw.gameday_weather"
GAME_MEANS = [
    "runs",
    "home_runs",
    "home_team_home_runs",
    "visiting_team_home_runs",
    "game_time_minutes",
]
WEATHER_MEANS = ["temperature", "wind_speed", "humidity"]
CURRENT_COLUMNS = [
    "updated_at",
    "summary",
    "temperature_f",
    "feels_like_f",
    "heat_index_f",
    "wind_chill_f",
    "humidity_percent",
    "rain_chance_percent",
    "comfort",
]
WIND_KEYS = {
    "wind_speed_mph": "speedMph",
    "wind_cardinal": "directionCardinal",
    "wind_label": "label",
}
# Profile cards as (metric, title, unit, description).
CARDS = [
    ("avg_temp", "Average Temperature", "F", "Mean temperature over all records"),
    ("avg_wind_speed", "Average Wind Speed", "mph", "Mean wind speed over all records"),
    ("precip_days", "Precipitation Days", "days", "Records with any precipitation"),
]


def conditions(current: DataFrame, provider: Mapping[str, str] = PROVIDER) -> DataFrame:
    """Build conditions documents, including the outlook, from `current.current_conditions` rows."""
    wind = {key: col(name) for name, key in WIND_KEYS.items()}
    return _build_documents(
        current,
        ["refresh_id", "site_id"],
        {
            "schemaVersion": SCHEMA_VERSION,
            "generatedAt": format_iso_timestamp(col("fetched_at")),
            "location": struct(*LOCATION_COLUMNS),
            "source": {**provider, "observationStationId": col("station_id")},
            "current": {**_camel_case_columns(CURRENT_COLUMNS), "wind": wind},
            "forecast": col("outlook"),
        },
    )


def conditions_columns() -> list[Column]:
    """Return the column expressions that flatten a conditions document."""
    return [
        col("source.observationStationId").alias("station_id"),
        *(
            col(f"current.{_to_camel_case(name)}").alias(name)
            for name in CURRENT_COLUMNS
        ),
        *(col(f"current.wind.{key}").alias(name) for name, key in WIND_KEYS.items()),
    ]


def today_forecast(
    forecasts: DataFrame, provider: Mapping[str, str] = PROVIDER
) -> DataFrame:
    """Build today's forecast documents from `forecasts.today_forecasts` rows."""
    return _build_documents(
        forecasts,
        ["refresh_id", "site_id"],
        {
            "schemaVersion": SCHEMA_VERSION,
            "location": struct(*LOCATION_COLUMNS),
            "source": provider,
            "todayForecast": _forecast_input_fields("fetched_at"),
        },
    )


def today_forecast_schema() -> str:
    """Return the DDL schema of the forecast document fields that `extract_targets` reads."""
    column_types = INPUT_TABLES["forecast_targets"]
    fields = {
        "generatedAt": "string",
        **{_to_camel_case(name): column_types[name] for name in TODAY_COLUMNS},
    }
    return f"refresh_id bigint, site_id bigint, todayForecast struct<{to_ddl(fields)}>"


def extract_targets(forecast_documents: DataFrame) -> DataFrame:
    """Flatten forecast documents into targets for the similarity search."""
    return forecast_documents.select(
        "refresh_id",
        "site_id",
        col("todayForecast.generatedAt")
        .try_cast("timestamp_ntz")
        .alias("generated_at"),
        *(
            col(f"todayForecast.{_to_camel_case(name)}").alias(name)
            for name in TODAY_COLUMNS
        ),
    )


def similarity(
    summaries: DataFrame,
    recent_matches: DataFrame,
    key: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build similarity documents from the output of `with_summary` and `find_recent_matches`."""
    match_fields = {
        "date": col("date"),
        "historical_temperature_f": col("temp_f"),
        "historical_wind_speed_mph": col("wind_mph"),
        "historical_wind_direction_degrees": col("bearing"),
        **{name: col(name) for name in (*OUTCOMES.values(), *DELTA_COLUMNS)},
    }
    matches = recent_matches.groupBy(QUERY_KEY).agg(
        collect_ordered_list("position", _build_nested_column(match_fields)).alias(
            "matches"
        )
    )
    criteria = {
        "temperature_f": ("high_temperature_f", tolerance.temperature),
        "wind_speed_mph": ("wind_speed_mph", tolerance.speed),
        "wind_direction_degrees": ("wind_direction_degrees", tolerance.bearing),
    }
    return _build_documents(
        join_aggregated(summaries, matches, QUERY_KEY, "left"),
        [key, "site_id"],
        {
            "generated_at": _format_timestamp(as_of),
            "source": {"joined_tables": [GAMES_TABLE, WEATHER_TABLE]},
            "forecast_input": _forecast_input_fields("generated_at"),
            "criteria": {
                name: {"target": col(column), "tolerance": max_delta}
                for name, (column, max_delta) in criteria.items()
            },
            "results": {
                "matched_game_count": col("matched_game_count"),
                "averages": struct(*OUTCOMES),
            },
            "matches": coalesce("matches", array()),
        },
    )


def similarity_columns() -> list[Column]:
    """Return the column expressions that flatten a similarity document's results."""
    means = (col(f"results.averages.{name}") for name in OUTCOMES)
    return [col("results.matched_game_count"), *means]


def weather_baseline(
    baselines: DataFrame,
    humidity_column: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build one document per park from `baselines.weather_baselines`."""
    averages = struct(*WEATHER_MEANS).alias("averages")
    month = struct("month_number", "month", averages, "record_count")
    return _build_documents(
        _group_baselines_by_park(baselines, averages, month),
        ["site_id"],
        {
            "generated_at": _format_timestamp(as_of),
            "source": {"table": WEATHER_TABLE},
            "metrics": {"all_days": col("overall"), "by_month": col("by_month")},
            "metadata": {
                "columns": {
                    "date": "date",
                    "temperature": "temperature_2m_mean_fahrenheit",
                    "wind_speed": "windspeed_10m_max_mph",
                    "humidity": humidity_column,
                },
                "notes": [
                    "Each month pools all years.",
                    "Humidity is null if the weather table doesn't record it.",
                ],
            },
        },
    )


def game_baseline(baselines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build one document per park from `baselines.game_baselines`."""
    averages = struct(*GAME_MEANS).alias("averages")
    overall = struct(
        struct("game_count", "date_min", "date_max").alias("summary"),
        struct("game_count", averages).alias("all_games"),
    )
    month = struct("month_number", "month", "game_count", averages)
    return _build_documents(
        _group_baselines_by_park(baselines, overall, month),
        ["site_id"],
        {
            "generated_at": _format_timestamp(as_of),
            "source": {"table": GAMES_TABLE},
            "summary": col("overall.summary"),
            "metrics": {
                "all_games": col("overall.all_games"),
                "by_month": col("by_month"),
            },
            "metadata": {
                "notes": [
                    "Each month pools all years.",
                    "Runs and home runs add up both teams.",
                ]
            },
        },
    )


def extract_monthly_baselines(baseline_documents: DataFrame) -> DataFrame:
    """Flatten weather or game baseline documents into one row of averages per park and month."""
    months = baseline_documents.select("site_id", inline("metrics.by_month"))
    return months.select("site_id", "month_number", "averages.*")


def profile(
    summaries: DataFrame,
    series: DataFrame,
    source_table: str,
    columns_by_role: Mapping[str, str | None],
    as_of: datetime | None = None,
) -> DataFrame:
    """Build one document per park from `profile.summary` and `profile.daily_series`."""
    series_by_park = series.groupBy("site_id").agg(
        *(
            collect_ordered_list(
                "position", struct("date", "value"), col("series") == name
            ).alias(name)
            for name in SERIES.values()
        )
    )
    return _build_documents(
        summaries.join(series_by_park, "site_id", "left"),
        ["site_id"],
        {
            "generated_at": _format_timestamp(as_of),
            "summary": struct("record_count", "date_min", "date_max"),
            "cards": [
                {
                    "id": metric,
                    "title": title,
                    "value": col(metric).cast("double"),
                    "unit": unit,
                    "description": description,
                }
                for metric, title, unit, description in CARDS
            ],
            "series": {name: coalesce(name, array()) for name in SERIES.values()},
            "metadata": {
                "source_table": source_table,
                "detected_columns": {
                    "date": columns_by_role["date"],
                    "temperature": columns_by_role["temperature"],
                    "wind_speed": columns_by_role["wind"],
                    "precipitation": columns_by_role["precipitation"],
                },
            },
        },
    )


def _group_baselines_by_park(
    baselines: DataFrame, overall: Column, month: Column
) -> DataFrame:
    is_overall = col("month_number") == ALL_MONTHS
    return baselines.groupBy("site_id").agg(
        F.first(when(is_overall, overall), ignorenulls=True).alias("overall"),
        collect_ordered_list("month_number", month, ~is_overall).alias("by_month"),
    )


def _forecast_input_fields(generated_at: str) -> dict[str, Column]:
    return {
        "generatedAt": format_iso_timestamp(col(generated_at)),
        **_camel_case_columns(TODAY_COLUMNS),
    }


def _format_timestamp(as_of: datetime | None) -> str:
    return (as_of or datetime.now(UTC)).isoformat()


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.title() for word in rest)


def _camel_case_columns(names: Sequence[str]) -> dict[str, Column]:
    return {_to_camel_case(name): col(name) for name in names}


def _build_documents(df: DataFrame, ids: Sequence[str], shape: Mapping) -> DataFrame:
    return df.select(
        *ids, *(_build_nested_column(value).alias(key) for key, value in shape.items())
    )


def _build_nested_column(shape) -> Column:
    """Recursively convert mappings to structs, lists to arrays and constants to literals."""
    if isinstance(shape, Mapping):
        return struct(
            *(_build_nested_column(value).alias(key) for key, value in shape.items())
        )
    if isinstance(shape, list):
        return array(*map(_build_nested_column, shape))
    return lit(None).cast("string") if shape is None else lit(shape)
