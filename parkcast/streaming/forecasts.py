"""Streaming jobs for forecast refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from parkcast.functions import outcomes
from parkcast.functions.times import HOUR
from parkcast.operators import similarity, stations
from parkcast.operators.columns import accepted
from parkcast.operators.forecasts import today_forecasts
from parkcast.operators.games import game_days
from parkcast.operators.groups import latest_per_key
from parkcast.operators.timeline import with_lookahead_peak
from parkcast.operators.tolerance import FORECAST_COLUMNS
from parkcast.operators.weather import CONDITION_COLUMNS
from parkcast.session import checkpoint
from parkcast.sinks.formats import BY_DAY
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs
from parkcast.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream
from parkcast.streaming.station_log import LoggedBatch

LOOKAHEAD_SECONDS = 3 * HOUR


def stream_forecast_similarity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each park's similar-games summary for its latest complete forecast."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table_spec = ("park_answers", "site_id")
    order_cols = ["fetched_at", "refresh_id"]
    parks = inputs.parks()
    historical_days = game_days(inputs.games(), inputs.weather())
    historical_days = checkpoint(
        historical_days.select(
            "site_id", *CONDITION_COLUMNS, "copies", *outcomes.TOTAL_COLUMNS
        )
    )

    def process_batch(batch_df: DataFrame, batch_workspace: Workspace) -> None:
        target_cols = ["site_id", "refresh_id", "fetched_at", *FORECAST_COLUMNS]
        forecasts = similarity.flag_incomplete(today_forecasts(batch_df, parks))
        forecasts = forecasts.select(*target_cols, "problem", "forecast_body")
        targets = (
            batch_workspace.screened("streamed_targets")
            .append(forecasts)
            .select(target_cols)
        )
        latest = latest_per_key(targets, ["site_id"], order_cols)
        table = batch_workspace.keyed(*table_spec)
        if table.exists():
            existing = table.read().select(
                "site_id", struct(*order_cols).alias("standing")
            )
            is_newer = isnull("standing") | (struct(*order_cols) > col("standing"))
            latest = (
                latest.join(existing, "site_id", "left")
                .filter(is_newer)
                .select(target_cols)
            )
        table.upsert(similarity.with_summary(latest, historical_days))

    refreshes = inputs.stream("forecast_refreshes", pace.files_per_batch)
    run_stream(refreshes, workspace, "forecast_similarity", process_batch, pace)
    return workspace.keyed(*table_spec).read()


def stream_forecast_vs_observed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Flag forecast highs that the station's readings exceed within the next three hours.

    Both streams are appended to one log, so either side of the join can arrive first. A reading
    can affect results for forecasts from the same day and the previous day.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table_spec = ("forecast_verdicts", "refresh_id")
    parks = inputs.parks()
    refreshes = inputs.stream("forecast_refreshes", pace.files_per_batch)
    observations = inputs.stream("station_observations", pace.files_per_batch)
    forecasts = (
        accepted(today_forecasts(refreshes, parks))
        .join(
            stations.with_first_station(parks).select("site_id", "station_id"),
            "site_id",
        )
        .selectExpr(
            "station_id",
            "fetched_at AS at",
            "refresh_id",
            "site_id",
            "high_temperature_f",
        )
    )
    readings = stations.with_us_units(stations.parse_valid_readings(observations))
    readings = readings.selectExpr("station_id", "observed_at AS at", "temperature_f")
    events = forecasts.dropna().unionByName(readings.dropna(), allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_workspace: Workspace) -> None:
        logged_batch = LoggedBatch(
            batch_workspace.table("forecast_and_reading_log", BY_DAY), batch_df, "at"
        )
        forecasts_with_peak = with_lookahead_peak(
            logged_batch.history(before=1).filter("refresh_id IS NOT NULL"),
            logged_batch.history(before=1, after=1).filter("temperature_f IS NOT NULL"),
            "station_id",
            "at",
            "at",
            "temperature_f",
            LOOKAHEAD_SECONDS,
        )
        updates = forecasts_with_peak.filter("peak IS NOT NULL").selectExpr(
            "refresh_id",
            "site_id",
            "high_temperature_f",
            "peak AS observed_max_f",
            "last_at AS last_observed_at",
            "peak > high_temperature_f AS overtaken",
        )
        batch_workspace.keyed(*table_spec).upsert(updates)

    run_stream(events, workspace, "forecast_vs_observed", process_batch, pace)
    return workspace.keyed(*table_spec).read()
