"""Streaming jobs for station observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    transform,
)

from parkcast.operators import stations
from parkcast.operators.stations import READING_KEY, parse_valid_readings
from parkcast.sinks.formats import BY_DAY
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs
from parkcast.sources.responses import parse_observations
from parkcast.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream
from parkcast.streaming.station_log import LoggedBatch

_MEASUREMENT_COLUMNS = ["temperature_c", "humidity", "wind_kmh", "bearing"]


def stream_reading_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest polled observations into a clean table, deduplicating refetched readings.

    Other jobs load readings from this job's log when `out_dir` is their first data directory.
    """
    workspace = Workspace(spark, out_dir)
    reading_cols = [*READING_KEY, *_MEASUREMENT_COLUMNS]

    def process_batch(batch_df: DataFrame, batch_workspace: Workspace) -> None:
        log = batch_workspace.screened("polled_observations", BY_DAY)
        logged_batch = LoggedBatch(log, parse_observations(batch_df), "observed_at")
        table = batch_workspace.table("clean_readings", BY_DAY)
        new_readings = logged_batch.rows.select(*reading_cols, "day").distinct()
        if table.exists():
            new_readings = new_readings.subtract(
                logged_batch.stored_near(table).select(new_readings.columns)
            )
        table.append(new_readings)

    run_stream(
        _read_observation_stream(spark, data_dir, pace),
        workspace,
        "reading_ingest",
        process_batch,
        pace,
    )
    return workspace.table("clean_readings").read().select(reading_cols)


def stream_latest_conditions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each park's latest reading. The streaming state holds one row per station."""
    workspace = Workspace(spark, out_dir)
    parks = stations.with_first_station(Inputs(spark, data_dir).parks())
    display_cols = ["temperature_f", "feels_like_f", "humidity_percent", "wind_label"]
    latest = (
        stations.normalise_readings(
            parse_valid_readings(_read_observation_stream(spark, data_dir, pace))
        )
        .groupBy("station_id")
        .agg(
            F.max(struct("observed_at", "observation_id", *display_cols)).alias(
                "latest"
            )
        )
        .select("station_id", "latest.*")
    )

    def process_batch(batch_df: DataFrame, _: Workspace) -> None:
        updates = batch_df.join(parks, "station_id")
        updates = updates.select(
            "site_id", "station_id", "observation_id", "observed_at", *display_cols
        )
        # Use the untagged workspace: replays must run to rebuild state; the upsert is idempotent.
        workspace.keyed("latest_conditions", "site_id").upsert(updates)

    run_stream(latest, workspace, "latest_conditions", process_batch, pace)
    return workspace.keyed("latest_conditions", "site_id").read()


def stream_station_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain hourly temperature, humidity and wind aggregates per station."""
    workspace = Workspace(spark, out_dir)
    table_spec = ("station_hours", "station_id", "hour_start")

    def process_batch(batch_df: DataFrame, batch_workspace: Workspace) -> None:
        readings = parse_valid_readings(batch_df).select(
            "observation_id", *READING_KEY, "fetched_at", *_MEASUREMENT_COLUMNS
        )
        logged_batch = LoggedBatch(
            batch_workspace.table("hourly_log", BY_DAY), readings, "observed_at"
        )
        batch_workspace.keyed(*table_spec).upsert(
            stations.station_hours(logged_batch.history())
        )

    run_stream(
        _read_observation_stream(spark, data_dir, pace),
        workspace,
        "station_hourly",
        process_batch,
        pace,
    )
    return workspace.keyed(*table_spec).read()


def stream_wind_turns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Alert on in/out wind reversals per station, retracting alerts invalidated by late readings.

    A reading can affect alerts up to two hours later, so on the same day or the next. Both days are
    recomputed, using the previous day as lookback.
    """
    workspace = Workspace(spark, out_dir)
    table_spec = ("wind_turns", "day", *READING_KEY)

    def process_batch(batch_df: DataFrame, batch_workspace: Workspace) -> None:
        readings = parse_valid_readings(batch_df).select(
            "observation_id", *READING_KEY, "wind_kmh", "bearing"
        )
        logged_batch = LoggedBatch(
            batch_workspace.table("wind_log", BY_DAY), readings, "observed_at"
        )
        alerts = stations.wind_turns(logged_batch.history(before=1, after=1))
        alerts = logged_batch.near(
            alerts.withColumn("day", col("observed_at").cast("date")), after=1
        )
        table = batch_workspace.keyed(*table_spec, layout=BY_DAY)
        table.upsert(
            alerts, logged_batch.stored_near(table, after=1) if table.exists() else None
        )

    run_stream(
        _read_observation_stream(spark, data_dir, pace),
        workspace,
        "wind_turns",
        process_batch,
        pace,
    )
    return (
        workspace.keyed(*table_spec)
        .read()
        .select(*READING_KEY, "previous_at", "wind", "wind_kmh")
    )


def stream_heat_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Sessionize hot readings into heat spells per station, merging spells bridged by late data.

    New hot readings are merged directly with stored spells, so a long spell's readings are never
    rescanned. Each spell is stored in every day partition it spans, so only partitions near the
    batch are read. The log is used only to avoid counting a timestamp twice.
    """
    workspace = Workspace(spark, out_dir)
    table_spec = ("heat_spells", "day", "station_id", "started_at")

    def process_batch(batch_df: DataFrame, batch_workspace: Workspace) -> None:
        hot_readings = stations.filter_hot_readings(parse_valid_readings(batch_df))
        hot_readings = hot_readings.select(
            *READING_KEY, "feels_like_f", lit(batch_workspace.tag).alias("batch")
        )
        logged_batch = LoggedBatch(
            batch_workspace.table("heat_log", BY_DAY), hot_readings, "observed_at"
        )
        hourly_spells = stations.build_hourly_heat_spells(
            logged_batch.history(), counted=col("batch") == batch_workspace.tag
        )
        table = batch_workspace.keyed(*table_spec, layout=BY_DAY)
        if table.exists():
            nearby_spells = logged_batch.stored_near(table, before=1, after=1)
            existing = nearby_spells.select(hourly_spells.columns).distinct()
            merged = stations.merge_spells(hourly_spells.union(existing))
            table.upsert(
                _explode_by_day(merged.subtract(existing)),
                _explode_by_day(existing.subtract(merged)),
            )
        else:
            table.upsert(_explode_by_day(stations.merge_spells(hourly_spells)))

    run_stream(
        _read_observation_stream(spark, data_dir, pace),
        workspace,
        "heat_spells",
        process_batch,
        pace,
    )
    return (
        workspace.keyed(*table_spec).read().filter("day = date(started_at)").drop("day")
    )


def _explode_by_day(spells: DataFrame) -> DataFrame:
    offsets = sequence(lit(0), datediff("ended_at", "started_at"))
    days = transform(
        offsets, lambda offset: date_add(col("started_at").cast("date"), offset)
    )
    return spells.withColumn("day", explode(days))


def _read_observation_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return Inputs(spark, data_dir).stream("station_observations", pace.files_per_batch)
