"""Jobs over stored forecasts: periods, today's forecast, the outlook and forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from parkcast.functions.times import instant
from parkcast.operators import archive, documents, forecasts
from parkcast.operators.columns import accepted
from parkcast.operators.similarity import flag_incomplete
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs
from parkcast.sources.responses import parse_archive, with_periods


def publish_today_forecasts(
    inputs: Inputs, workspace: Workspace, strict: bool = False
) -> DataFrame:
    """Overwrite each refresh's forecast document, and quarantine refreshes that yield none.

    If `strict`, any such refresh or incomplete forecast fails the job before anything is published.
    """
    selected = forecasts.today_forecasts(inputs.refreshes(), inputs.parks())
    if strict:
        selected = flag_incomplete(selected)
    valid = workspace.screened("today_forecasts").screen(selected, strict)
    return workspace.documents("today_forecast").replace(
        documents.today_forecast(valid)
    )


def today_forecast_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select today's daytime forecast for every refresh and publish it with numeric wind values."""
    published = publish_today_forecasts(
        Inputs(spark, data_dir), Workspace(spark, out_dir)
    )
    return documents.extract_targets(published).drop("generated_at")


def forecast_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stored forecasts to one row per period, with its position and numeric wind values."""
    return forecasts.explode_periods(Inputs(spark, data_dir).refreshes()).select(
        "refresh_id",
        "position",
        "site_id",
        "period.name",
        col("period.startTime").alias("start_time"),
        instant(col("period.startTime")).alias("starts_at"),
        col("period.isDaytime").alias("is_daytime"),
        col("period.temperature").alias("temperature_f"),
        col("period.shortForecast").alias("summary"),
        "wind_speed_mph",
        "wind_direction_degrees",
    )


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refresh's three-day outlook, with every day's high and the next night's low."""
    days = posexplode(forecasts.outlook(col("periods"))).alias("index", "day")
    return (
        with_periods(Inputs(spark, data_dir).refreshes())
        .select("refresh_id", "site_id", days)
        .selectExpr(
            "refresh_id",
            "index + 1 AS day_no",
            "site_id",
            "day.date AS start_time",
            "day.label",
            "day.summary",
            "day.highF AS high_f",
            "day.lowF AS low_f",
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forecast highs against archived highs, by park and lead time in days."""
    inputs = Inputs(spark, data_dir)
    actual = archive.get_latest_daily_records(
        accepted(parse_archive(inputs.archive())), ["temperature_2m_max"]
    )
    return forecasts.compute_accuracy(_load_daily_forecasts(inputs), actual)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how the forecast high for each park and day changed across refreshes."""
    return forecasts.summarise_revisions(_load_daily_forecasts(Inputs(spark, data_dir)))


def scheduled_game_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scheduled game day to the latest forecast available before that day began."""
    inputs = Inputs(spark, data_dir)
    return forecasts.join_pregame_forecasts(
        inputs.schedule(), _load_daily_forecasts(inputs)
    )


def rain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive forecast hours in which rain is likely enough to disrupt play."""
    return forecasts.find_rain_windows(Inputs(spark, data_dir).refreshes())


def _load_daily_forecasts(inputs: Inputs) -> DataFrame:
    return forecasts.extract_daily_forecasts(inputs.refreshes(), inputs.parks())
