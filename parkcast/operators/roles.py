"""Infer column roles (date, temperature, etc.) from the column names of an arbitrary table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, lit, nullifzero
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

# Candidate column names for each role, in priority order.
ROLE_NAMES = {
    "date": (
        "date",
        "game_date",
        "observation_date",
        "record_date",
        "timestamp",
        "datetime",
    ),
    "temperature": (
        "temperature_2m_mean_fahrenheit",
        "temperature_2m_max_fahrenheit",
        "temperature_2m_mean",
        "avg_temp",
        "temperature",
        "temp",
    ),
    "wind": (
        "windspeed_10m_max_mph",
        "windspeed_10m_max",
        "avg_wind_speed",
        "wind_speed",
        "windspeed",
    ),
    "precipitation": (
        "precipitation_sum_inches",
        "precipitation_sum",
        "precipitation",
        "precip",
        "rain_sum_inches",
        "rain_sum",
    ),
}
HUMIDITY_NAMES = (
    "relative_humidity_2m_mean",
    "relative_humidity_2m_avg",
    "relative_humidity_mean",
    "relative_humidity",
    "humidity",
)


def resolve_role_columns(columns: Iterable[str]) -> dict[str, str | None]:
    """Map each role to a column by exact name, falling back to a substring match.

    Matching is case-insensitive. Ties are broken by candidate priority, then by column order.
    """
    columns = list(columns)
    return {
        role: _best_match(columns, names, partly=True)
        for role, names in ROLE_NAMES.items()
    }


def humidity_column(columns: Iterable[str]) -> str | None:
    """Find the humidity column by exact name, to exclude non-measurements like 'humidity_alarm'."""
    return _best_match(list(columns), HUMIDITY_NAMES, partly=False)


def match_rank(
    column_name: Column, candidates: Sequence[str], partly: bool = True
) -> Column:
    """Rank normalised column names stored as data, with the same priority as `_best_match`.

    The lowest rank is the best match, and null means no match.
    """
    conditions = [column_name == name for name in candidates]
    if partly:
        conditions += [column_name.contains(name) for name in candidates]
    return nullifzero(array_position(array(*conditions), True))


def numeric_column_or_null(df: DataFrame, col_name: str | None) -> Column:
    """Return the named column, or a null literal if `col_name` is None or it isn't numeric."""
    is_numeric = col_name and isinstance(df.schema[col_name].dataType, NumericType)
    return df[col_name] if is_numeric else lit(None).cast("double")


def select_role_values(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the keys and one column per role, using null if it is missing or has the wrong type.

    Precipitation is omitted instead, since a null there would be counted as a dry day.
    """
    role_cols = resolve_role_columns(df.columns)
    role_types = {
        role: df.schema[name].dataType for role, name in role_cols.items() if name
    }
    has_date = isinstance(
        role_types.get("date"), DateType | TimestampNTZType | TimestampType
    )
    role_exprs = {
        "date": (df[role_cols["date"]] if has_date else lit(None)).cast("date"),
        "temperature": numeric_column_or_null(df, role_cols["temperature"]),
        "wind": numeric_column_or_null(df, role_cols["wind"]),
    }
    if isinstance(role_types.get("precipitation"), NumericType):
        role_exprs["precipitation"] = df[role_cols["precipitation"]]
    return df.select(*keys, *(expr.alias(role) for role, expr in role_exprs.items()))


def _best_match(
    columns: Sequence[str], candidates: Sequence[str], partly: bool
) -> str | None:
    matches = [
        (name != column.lower(), priority, col_index)
        for priority, name in enumerate(candidates)
        for col_index, column in enumerate(columns)
        if name == column.lower() or (partly and name in column.lower())
    ]
    return columns[min(matches)[-1]] if matches else None
