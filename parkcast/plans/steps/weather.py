"""Pipeline steps that join the schedule to archive weather, then enrich and aggregate it."""

from pyspark.sql import DataFrame, SparkSession

from parkcast.operators import archive, baselines
from parkcast.operators.columns import accepted
from parkcast.operators.weather import BEARING, PARK_DAY_KEY, WIND_SPEED, enrich
from parkcast.schemas import WEATHER_MEASURES
from parkcast.sources.inputs import Inputs
from parkcast.sources.responses import parse_archive


def schedule_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated schedule rows, with the date string used in archive requests."""
    return archive.scheduled_dates(Inputs(spark, data_dir).schedule())


def archive_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range to request for each park that has a valid date."""
    date_ranges = archive.request_date_ranges(Inputs(spark, data_dir).schedule())
    return date_ranges.filter("game_rows > 0").select(
        "site_id", "start_date", "end_date"
    )


def archive_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel arrays of each valid archive response into one row per listed day."""
    return archive.entries(accepted(parse_archive(Inputs(spark, data_dir).archive())))


def schedule_weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join dated schedule rows to archive weather, flagging unmatched rows with a problem."""
    inputs = Inputs(spark, data_dir)
    daily_weather = archive.get_latest_daily_records(
        accepted(parse_archive(inputs.archive()))
    )
    return archive.schedule_weather(inputs.schedule(), daily_weather)


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all US unit conversions and labels to game-day weather, without writing the result."""
    return enrich(Inputs(spark, data_dir).weather(as_stored=True))


def temperature_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five daily temperatures in Celsius and Fahrenheit."""
    return _load_enriched_weather(
        spark, data_dir, *(name for name in WEATHER_MEASURES if "temperature" in name)
    )


def precipitation_inches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily precipitation and rain in millimetres and inches."""
    return _load_enriched_weather(spark, data_dir, "precipitation_sum", "rain_sum")


def snowfall_inches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snowfall in centimetres and inches."""
    return _load_enriched_weather(spark, data_dir, "snowfall_sum")


def wind_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily wind speed and gusts in km/h and mph."""
    return _load_enriched_weather(spark, data_dir, WIND_SPEED, "windgusts_10m_max")


def weather_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's weather code and its label."""
    return _load_enriched_weather(spark, data_dir, "weather_code")


def wind_compass_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's wind bearing and its compass direction."""
    return _load_enriched_weather(spark, data_dir, BEARING).drop(f"{BEARING}_baseball")


def wind_field_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's wind bearing and its direction relative to the baseball field."""
    return _load_enriched_weather(spark, data_dir, BEARING).drop(f"{BEARING}_cardinal")


def weather_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average game-day weather over all parks."""
    weather = Inputs(spark, data_dir).weather(as_stored=True)
    return baselines.overall(weather, baselines.weather_aggregates(weather))


def weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average game-day weather over all parks by calendar month."""
    weather = Inputs(spark, data_dir).weather(as_stored=True)
    return baselines.monthly(weather, baselines.weather_aggregates(weather)).orderBy(
        "month_number"
    )


def _load_enriched_weather(
    spark: SparkSession, data_dir: str, *source_columns: str
) -> DataFrame:
    return enrich(
        Inputs(spark, data_dir).weather().select(*PARK_DAY_KEY, *source_columns)
    )
