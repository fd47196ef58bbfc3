"""Compute game totals and join games to weather.

The weather table duplicates a day for each scheduled game, so a direct join fans out: two games
and two weather rows produce four *pairs*. Published similarity metrics count pairs; analyses of
weather effects on play count each game once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit, try_add

from parkcast.functions import outcomes
from parkcast.operators.columns import all_not_null, flag_invalid_rows
from parkcast.operators.groups import join_aggregated, repeat_rows, top_n_per_key
from parkcast.operators.weather import (
    MEAN_TEMPERATURE,
    PARK_DAY_KEY,
    weather_days,
    with_conditions,
)

GAME_KEY = ["date", "game_number", "home_team"]


def with_totals(games: DataFrame) -> DataFrame:
    """Add `total_runs` and `total_home_runs` across both teams; null if either value is null."""
    return games.withColumns(
        {
            "total_runs": try_add("home_score", "visiting_score"),
            "total_home_runs": try_add("home_home_runs", "visiting_home_runs"),
        }
    )


def flag_missing_keys(games: DataFrame) -> DataFrame:
    """Set `problem` on games with a null `GAME_KEY` column, unless it is already set."""
    return flag_invalid_rows(games, ~all_not_null(GAME_KEY), "incomplete key")


def join_game_weather(games: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each game to every weather row for its park and day, including duplicates."""
    return with_totals(games).join(with_conditions(weather), PARK_DAY_KEY)


def join_deduplicated_weather(
    games: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each game to its day's deduplicated weather; `copies` is the original row count."""
    # Force a sort-merge join: Spark underestimates the column-pruned games and would broadcast them.
    return join_aggregated(
        with_totals(games), weather_days(weather).hint("merge"), PARK_DAY_KEY, how
    )


def aggregate_daily_totals(games: DataFrame) -> DataFrame:
    """Aggregate outcome totals per park and day."""
    return (
        with_totals(games.dropna(subset=PARK_DAY_KEY))
        .groupBy(PARK_DAY_KEY)
        .agg(*outcomes.total_aggregates())
    )


def game_days(
    games: DataFrame, weather: DataFrame, temperature: str = MEAN_TEMPERATURE
) -> DataFrame:
    """Return outcome totals, weather and `copies` for each park and day present in both inputs.

    Both sides are aggregated before the join, so a park has at most one row per date regardless of
    the number of games or duplicate weather rows.
    """
    return aggregate_daily_totals(games).join(
        weather_days(weather, temperature), PARK_DAY_KEY
    )


def get_earliest_pairs(
    games: DataFrame, weather: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each park's first `limit` game-weather pairs by date and game id, with `position`."""
    pairs = repeat_rows(
        join_deduplicated_weather(games, weather), least("copies", lit(limit))
    )
    return top_n_per_key(pairs, ["site_id"], ["date", "game_id"], limit).select(
        "site_id",
        "position",
        "game_id",
        "date",
        "home_team",
        "visiting_team",
        "home_score",
        "visiting_score",
        "temperature_2m_max",
        "precipitation_sum",
        "windspeed_10m_max",
    )
