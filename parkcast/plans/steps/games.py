"""Steps that transform game logs into game averages and similarity search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, month

from parkcast.functions.outcomes import OUTCOMES
from parkcast.functions.times import month_name
from parkcast.operators import baselines, comparisons, similarity
from parkcast.operators.baselines import PARK_MONTH_KEYS
from parkcast.operators.games import get_earliest_pairs, game_days, with_totals
from parkcast.operators.groups import latest_per_key, join_aggregated
from parkcast.operators.similarity import QUERY_KEY
from parkcast.operators.tolerance import (
    DEFAULT_TOLERANCE,
    DELTA_COLUMNS,
    Tolerance,
    with_deltas,
)
from parkcast.operators.weather import CONDITION_COLUMNS, PARK_DAY_KEY, with_conditions
from parkcast.sources import gamelogs
from parkcast.sources.inputs import Inputs


def repair_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split log lines into 161 string fields, padding short records and flagging long ones."""
    return gamelogs.repair_ragged_rows(Inputs(spark, data_dir).log_lines())


def gamelog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all game logs and return each file's game count, rejected count and date range."""
    inputs = Inputs(spark, data_dir)
    return (
        gamelogs.parse_games(inputs.log_lines(), inputs.parks())
        .groupBy("file_name")
        .agg(
            count_if(isnull("problem")).alias("games"),
            count("problem").alias("rejected"),
            F.min("date").alias("date_min"),
            F.max("date").alias("date_max"),
        )
    )


def game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game's total runs and home runs across both teams."""
    games = with_totals(Inputs(spark, data_dir).games())
    return games.select("game_id", "total_runs", "total_home_runs")


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game's month number, month name and ISO date, as used in reports."""
    return (
        Inputs(spark, data_dir)
        .games()
        .select(
            "game_id",
            month("date").alias("month_number"),
            month_name(month("date")).alias("month"),
            col("date").cast("string").alias("iso_date"),
        )
    )


def game_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall game averages across all parks."""
    return baselines.overall(
        with_totals(Inputs(spark, data_dir).games()), baselines.game_aggregates()
    )


def game_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute game averages by calendar month, excluding games with no date."""
    games = with_totals(Inputs(spark, data_dir).games())
    return baselines.monthly(games, baselines.game_aggregates()).orderBy("month_number")


def earliest_joined_games(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the earliest `limit` rows of the game-weather join across all parks."""
    inputs = Inputs(spark, data_dir)
    pairs = get_earliest_pairs(inputs.games(), inputs.weather(), limit).drop("position")
    return pairs.orderBy("date", "game_id").limit(limit)


def month_baseline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast to its park's weather and game averages for the month it was generated."""
    inputs = Inputs(spark, data_dir)
    monthly_baselines = {
        "weather": baselines.weather_baselines(inputs.weather()),
        "games": baselines.game_baselines(inputs.games()),
    }
    targets = inputs.targets().join(
        inputs.parks().select("site_id", "timezone"), "site_id", "left"
    )
    for name, baseline in monthly_baselines.items():
        targets = comparisons.with_month_baseline(
            targets, col("generated_at"), baseline, name
        )
    metrics = [
        "weather.temperature",
        "weather.wind_speed",
        *(f"games.{name}" for name in OUTCOMES),
    ]
    return targets.select("target_id", *PARK_MONTH_KEYS, *metrics)


def weather_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deltas between every weather row and its park's latest complete forecast."""
    inputs = Inputs(spark, data_dir)
    complete_targets = inputs.targets().filter(similarity.is_complete())
    latest_targets = latest_per_key(
        complete_targets, ["site_id"], ["generated_at", "target_id"]
    )
    deltas = with_deltas(
        join_aggregated(with_conditions(inputs.weather()), latest_targets, ["site_id"])
    )
    return deltas.select("target_id", *PARK_DAY_KEY, *CONDITION_COLUMNS, *DELTA_COLUMNS)


def tolerance_filter(
    spark: SparkSession, data_dir: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Filter to weather rows within tolerance of their park's latest complete forecast."""
    return weather_deltas(spark, data_dir).filter(tolerance.admits())


def similar_game_summary(
    spark: SparkSession,
    data_dir: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    dedupe_weather: bool = False,
) -> DataFrame:
    """Count and average each complete forecast's similar games, without publishing anything."""
    inputs = Inputs(spark, data_dir)
    targets = (
        inputs.targets()
        .filter(similarity.is_complete())
        .select("target_id", *QUERY_KEY)
    )
    days = game_days(inputs.games(), inputs.weather())
    return similarity.with_summary(targets, days, tolerance, dedupe_weather)
