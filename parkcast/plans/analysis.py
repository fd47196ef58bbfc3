"""Jobs that analyze game outcomes by weather, and each park's climate."""

from pyspark.sql import DataFrame, SparkSession

from parkcast.operators import climate, splits
from parkcast.operators.games import (
    aggregate_daily_totals,
    game_days,
    join_deduplicated_weather,
)
from parkcast.operators.weather import PARK_DAY_KEY, weather_days, with_field_wind
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs


def played_games(inputs: Inputs) -> DataFrame:
    """Return one row per game joined to its weather, excluding games without weather."""
    return join_deduplicated_weather(inputs.games(), inputs.weather())


def outcomes_by_field_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs and home runs at each park by field-relative wind direction."""
    inputs = Inputs(spark, data_dir)
    return splits.aggregate_by_field_wind(game_days(inputs.games(), inputs.weather()))


def field_wind_by_orientation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label the wind using each park's field orientation, and compare outcomes by label."""
    inputs = Inputs(spark, data_dir)
    labelled = with_field_wind(inputs.weather(), inputs.read("park_orientations"))
    stored = Workspace(spark, out_dir).table("field_wind").replace(labelled)
    return splits.aggregate_by_oriented_field_wind(
        aggregate_daily_totals(inputs.games()), stored
    )


def outcomes_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare runs, game length and attendance across named weather conditions."""
    return splits.aggregate_by_condition(played_games(Inputs(spark, data_dir)))


def outcomes_weather_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by temperature band, wind band, rain and day/night, with all subtotals."""
    return splits.build_weather_cube(played_games(Inputs(spark, data_dir)))


def weather_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-park correlations of temperature, wind and rain with each outcome."""
    return splits.compute_correlations(played_games(Inputs(spark, data_dir)))


def season_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season-over-season trends in scoring, game length and game-day temperature."""
    inputs = Inputs(spark, data_dir)
    games = inputs.games().dropna(subset=PARK_DAY_KEY)
    return splits.compute_season_trends(
        join_deduplicated_weather(games, inputs.weather(), "left")
    )


def inning_runs_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs by inning and by whether the wind blows in, out or across."""
    return splits.aggregate_innings_by_wind(played_games(Inputs(spark, data_dir)))


def starter_weather_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each starting batter's and pitcher's team results in cold, mild and hot weather."""
    return splits.compute_starter_splits(played_games(Inputs(spark, data_dir)))


def weather_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find game days that were unusually warm, cold, windy or calm for their park and month."""
    return climate.detect_anomalies(weather_days(Inputs(spark, data_dir).weather()))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each park's monthly wind rose."""
    return climate.wind_rose(weather_days(Inputs(spark, data_dir).weather()))
