"""All-or-nothing ingestion: one invalid record rejects its whole file, schedule or refresh."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    nvl2,
    when,
)

from parkcast.errors import InputError
from parkcast.functions.delimited import UNBALANCED
from parkcast.operators import archive, documents
from parkcast.operators.columns import accepted
from parkcast.operators.forecasts import today_forecasts
from parkcast.operators.similarity import is_complete
from parkcast.session import checkpoint, run_concurrently
from parkcast.sinks.formats import CSV_EMPTY_NULLS, CSV_NULL_TOKENS
from parkcast.sinks.workspace import Workspace
from parkcast.sources.gamelogs import repair_ragged_rows
from parkcast.sources.inputs import Inputs
from parkcast.sources.responses import parse_archive


def strict_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish valid log files, park schedules and refreshes, and return the status of every unit.

    Logs and the schedules' weather are exported as CSV, and forecasts as JSON documents. Rejected
    units are quarantined or, if `strict`, fail the job before anything is published.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    lines = inputs.log_lines()
    schedule = inputs.schedule()
    if lines.isEmpty():
        raise InputError("There are no game log files")
    daily_weather = archive.get_latest_daily_records(
        accepted(parse_archive(inputs.archive()))
    )
    parsed = (
        repair_ragged_rows(lines),
        archive.schedule_weather(schedule, daily_weather, required=False),
        today_forecasts(inputs.refreshes(), inputs.parks()),
    )
    logs, weather, forecasts = run_concurrently(
        spark, (partial(checkpoint, df) for df in parsed)
    )

    has_error = isnotnull("problem")
    log_error = when(col("problem") == UNBALANCED, "open_quote").when(
        has_error, "long_record"
    )
    forecast_error = when(has_error, "unusable").when(~is_complete(), "incomplete")
    forecast_records = forecasts.withColumn("line_no", lit(None).cast("bigint"))
    unit_summaries = (
        _summarise_ingest_units("game_log", "file_name", lines, logs, log_error),
        _summarise_ingest_units(
            "schedule",
            "site_id",
            schedule,
            weather,
            when(has_error, "no_weather"),
            "no_dates",
        ),
        _summarise_ingest_units(
            "forecast", "refresh_id", forecasts, forecast_records, forecast_error
        ),
    )
    units_table = workspace.screened("ingested_units")
    valid_units = units_table.screen(
        reduce(DataFrame.unionByName, unit_summaries), strict
    )

    def filter_to_valid_units(kind: str, key: str, records: DataFrame) -> DataFrame:
        valid_keys = valid_units.filter(col("kind") == kind).select("unit")
        return records.join(
            valid_keys, records[key].cast("string") == valid_keys.unit, "left_semi"
        )

    logs = filter_to_valid_units("game_log", "file_name", logs).drop("problem", "line")
    weather = filter_to_valid_units("schedule", "site_id", weather).drop("problem")
    forecast_docs = documents.today_forecast(
        filter_to_valid_units("forecast", "refresh_id", forecasts)
    )
    run_concurrently(
        spark,
        [
            lambda: workspace.export("game_logs", logs, CSV_NULL_TOKENS),
            lambda: workspace.export("gameday_weather", weather, CSV_EMPTY_NULLS),
            lambda: workspace.documents("today_forecast").replace(forecast_docs),
        ],
    )
    return valid_units.unionByName(
        units_table.quarantined(), allowMissingColumns=True
    ).selectExpr(
        "kind",
        "unit",
        "coalesce(problem, 'accepted') AS status",
        "records",
        "faults",
        "first_fault_line",
        "nvl2(problem, 0, records) AS published_rows",
    )


def _summarise_ingest_units(
    kind: str,
    key: str,
    raw_rows: DataFrame,
    records: DataFrame,
    error: Column,
    error_if_empty: str | None = None,
) -> DataFrame:
    """Count records and errors per `key` in `raw_rows`, with the first error as `problem`."""
    error_line = when(error.isNotNull(), col("line_no"))
    unit_stats = records.groupBy(key).agg(
        count("*").alias("records"),
        count(error).alias("faults"),
        F.min(error_line).alias("first_fault_line"),
        coalesce(min_by(error, error_line), F.min(error)).alias("problem"),
    )
    return (
        raw_rows.select(key)
        .distinct()
        .join(unit_stats, key, "left")
        .withColumn("problem", nvl2("records", "problem", lit(error_if_empty)))
        .fillna(0, ["records", "faults"])
        .withColumns({"kind": lit(kind), "unit": col(key).cast("string")})
        .drop(key)
    )
