"""Overall and monthly averages of games and of game-day weather. Months are pooled across years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, unix_date, year

from parkcast.functions import outcomes
from parkcast.functions.means import exact_mean, mean_of_tenths
from parkcast.functions.rounding import half_even, scaled_half_away
from parkcast.functions.times import month_name
from parkcast.operators.games import aggregate_daily_totals, with_totals
from parkcast.operators.roles import humidity_column, numeric_column_or_null
from parkcast.operators.weather import (
    PARK_DAY_KEY,
    WIND_SPEED,
    daily_fahrenheit,
    daily_mph,
)

ALL_MONTHS = 0
PARK_MONTH_KEYS = ["site_id", "month_number"]


def overall(
    df: DataFrame, agg_exprs: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by `keys`. With no keys, return a single row, even for empty input."""
    return df.groupBy(*keys).agg(*agg_exprs)


def monthly(
    df: DataFrame, agg_exprs: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by `keys` and the calendar month of `date`, excluding rows with a null date."""
    dated_rows = df.filter("date IS NOT NULL").withColumn(
        "month_number", F.month("date")
    )
    return _aggregate_by_month_number(dated_rows, agg_exprs, keys)


def aggregate_overall_and_monthly(
    df: DataFrame, agg_exprs: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute overall and monthly aggregates in one pass.

    The overall row has `month_number` 0 and `month` 'All'.
    """
    periods = explode(array(lit(ALL_MONTHS), F.month("date")))
    exploded = df.withColumn("month_number", periods).filter("month_number IS NOT NULL")
    return _aggregate_by_month_number(exploded, agg_exprs, keys)


def game_aggregates() -> list[Column]:
    """Return aggregate expressions for the game count, date range and published means.

    The games must already have the columns added by `with_totals`.
    """
    source_columns = {
        "runs": "total_runs",
        "home_runs": "total_home_runs",
        "home_team_home_runs": "home_home_runs",
        "visiting_team_home_runs": "visiting_home_runs",
        "game_time_minutes": "game_time_minutes",
    }
    return [
        count("*").alias("game_count"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        *(
            scaled_half_away(avg(column)).alias(name)
            for name, column in source_columns.items()
        ),
    ]


def weather_aggregates(weather: DataFrame) -> list[Column]:
    """Return aggregate expressions for the weather row count and means.

    Humidity is null if `weather` has no humidity column.
    """
    humidity = numeric_column_or_null(weather, humidity_column(weather.columns))
    temperature = daily_fahrenheit(col("temperature_2m_mean"))
    return [
        count("*").alias("record_count"),
        half_even(mean_of_tenths(temperature)).alias("temperature"),
        half_even(mean_of_tenths(daily_mph(col(WIND_SPEED)))).alias("wind_speed"),
        half_even(exact_mean(humidity)).alias("humidity"),
    ]


def game_baselines(games: DataFrame) -> DataFrame:
    """Compute overall and monthly game statistics per park, without deduplicating reloaded games."""
    park_games = with_totals(games.filter("site_id IS NOT NULL"))
    return aggregate_overall_and_monthly(park_games, game_aggregates(), ["site_id"])


def weather_baselines(weather: DataFrame) -> DataFrame:
    """Compute overall and monthly weather statistics per park.

    Each day is counted once per scheduled game.
    """
    return aggregate_overall_and_monthly(
        weather, weather_aggregates(weather), ["site_id"]
    )


def trailing_baseline(games: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each park's rolling mean outcomes over the `window_days` ending on each game date."""
    trailing_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    totals = aggregate_daily_totals(games).withColumns(
        outcomes.sum_totals_over_window(trailing_window)
    )
    return totals.select(*PARK_DAY_KEY, "games", *outcomes.means())


def season_totals(games: DataFrame) -> DataFrame:
    """Sum outcomes per park, month and season, recording the highest game ID as `last_game_id`."""
    return (
        with_totals(games.dropna(subset=PARK_DAY_KEY))
        .groupBy(
            "site_id",
            F.month("date").alias("month_number"),
            year("date").alias("season"),
        )
        .agg(*outcomes.total_aggregates(), F.max("game_id").alias("last_game_id"))
    )


def running_totals(totals: DataFrame) -> DataFrame:
    """Compute cumulative totals across seasons for each park and month.

    `totals` may combine any number of `season_totals` results.
    """
    cumulative_window = Window.partitionBy(PARK_MONTH_KEYS).orderBy("season")
    totals_by_season = totals.groupBy(*PARK_MONTH_KEYS, "season").agg(
        *outcomes.sum_totals()
    )
    return totals_by_season.withColumns(
        outcomes.sum_totals_over_window(cumulative_window)
    )


def _aggregate_by_month_number(
    df: DataFrame, agg_exprs: Sequence[Column], keys: Sequence[str]
) -> DataFrame:
    month = month_name(col("month_number")).alias("month")
    return df.groupBy(*keys, "month_number").agg(month, *agg_exprs)
