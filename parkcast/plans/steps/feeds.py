"""Steps that transform stored observations and forecasts into current conditions and targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parkcast.operators import documents, forecasts, similarity, stations
from parkcast.operators.columns import accepted
from parkcast.operators.stations import READING_KEY
from parkcast.plans.forecasts import publish_today_forecasts
from parkcast.plans.live import refresh_conditions
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs
from parkcast.sources.responses import MEASUREMENTS

_PERIOD_KEY = ["refresh_id", "position"]


def observation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp, description and six metric measurements of every reading."""
    columns = ["observation_id", *READING_KEY, "description", *MEASUREMENTS]
    return _load_readings(spark, data_dir).select(columns).distinct()


def observation_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every reading to whole-number US units, without filling missing values."""
    columns = [
        "temperature_f",
        "heat_index_f",
        "wind_chill_f",
        "humidity_percent",
        "wind_speed_mph",
    ]
    converted = stations.with_us_units(_load_readings(spark, data_dir))
    return converted.select("observation_id", *columns).distinct()


def feels_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading's feels-like temperature, with heat index and wind chill filled in."""
    columns = ["observation_id", "feels_like_f", "heat_index_f", "wind_chill_f"]
    return (
        stations.normalise_readings(_load_readings(spark, data_dir))
        .select(columns)
        .distinct()
    )


def observed_wind_cardinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading's wind bearing and compass direction."""
    columns = ["observation_id", "bearing", "wind_cardinal"]
    return (
        stations.normalise_readings(_load_readings(spark, data_dir))
        .select(columns)
        .distinct()
    )


def comfort_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful refresh's comfort rating and the metrics it is derived from."""
    return accepted(refresh_conditions(Inputs(spark, data_dir))).select(
        "refresh_id",
        "temperature_f",
        "humidity_percent",
        "rain_chance_percent",
        "comfort",
    )


def condition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful refresh's summary and wind label."""
    conditions = accepted(refresh_conditions(Inputs(spark, data_dir)))
    return conditions.select("refresh_id", "summary", "wind_label")


def cardinal_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast period's wind direction as raw text and in degrees."""
    direction_text = col("period.windDirection").alias("wind_direction")
    return _load_periods(spark, data_dir).select(
        *_PERIOD_KEY, direction_text, "wind_direction_degrees"
    )


def wind_speed_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast period's wind speed as raw text and as a parsed value in mph."""
    speed_text = col("period.windSpeed").alias("wind_speed")
    return _load_periods(spark, data_dir).select(
        *_PERIOD_KEY, speed_text, "wind_speed_mph"
    )


def weekday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast period's weekday label, as used in an outlook."""
    label = forecasts.weekday_label(col("period")).alias("label")
    return _load_periods(spark, data_dir).select(*_PERIOD_KEY, label)


def day_night_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every daytime period's high with the following night's low."""
    paired_periods = forecasts.pair_day_night_periods(col("periods"))
    return forecasts.explode_periods(
        Inputs(spark, data_dir).refreshes(), paired_periods
    ).selectExpr(
        "refresh_id",
        "position AS day_no",
        "period.temperature AS high_f",
        "period.low AS low_f",
    )


def today_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select today's daytime period for every usable refresh, without publishing it."""
    inputs = Inputs(spark, data_dir)
    valid_forecasts = accepted(
        forecasts.today_forecasts(inputs.refreshes(), inputs.parks())
    )
    return valid_forecasts.select("refresh_id", "site_id", *forecasts.TODAY_COLUMNS)


def forecast_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish today's forecasts, read them back as targets and flag the incomplete ones."""
    published = publish_today_forecasts(
        Inputs(spark, data_dir), Workspace(spark, out_dir), strict
    )
    return similarity.flag_incomplete(documents.extract_targets(published))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.parse_valid_readings(Inputs(spark, data_dir).observations())


def _load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.explode_periods(Inputs(spark, data_dir).refreshes())
