"""Streaming job for game logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month

from parkcast.functions import outcomes
from parkcast.functions.rounding import scaled_half_away
from parkcast.operators.baselines import PARK_MONTH_KEYS
from parkcast.operators.games import GAME_KEY, flag_missing_keys, with_totals
from parkcast.operators.groups import latest_per_key, join_aggregated
from parkcast.operators.merges import LOG_ORDER
from parkcast.sinks.formats import BY_MONTH
from parkcast.sinks.workspace import Workspace
from parkcast.sources.gamelogs import parse_games
from parkcast.sources.inputs import Inputs
from parkcast.sources.text_files import with_line_numbers
from parkcast.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream


def stream_game_baselines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Incrementally maintain monthly game averages, with corrections superseding earlier records.

    For each game in a batch, its previous version is subtracted from the stored totals and its
    latest version is added. This avoids reaggregating the month's other games.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table_spec = ("monthly_game_totals", *PARK_MONTH_KEYS)
    parks = inputs.parks()

    def process_batch(batch_df: DataFrame, batch_workspace: Workspace) -> None:
        lines = (
            batch_df if "line_no" in batch_df.columns else with_line_numbers(batch_df)
        )
        records = with_totals(flag_missing_keys(parse_games(lines, parks))).select(
            *GAME_KEY,
            *LOG_ORDER,
            "site_id",
            *outcomes.OUTCOMES.values(),
            lit(batch_workspace.tag).alias("batch"),
            "problem",
            "line",
        )
        log = batch_workspace.screened("game_record_log", BY_MONTH)
        table = batch_workspace.keyed(*table_spec)
        new_records = log.append(records)
        if not table.exists():
            table.upsert(_monthly_totals(new_records))
            return
        partition_records = log.read(slices=BY_MONTH.slices_of(new_records))
        game_versions = join_aggregated(
            partition_records,
            new_records.select(GAME_KEY).distinct(),
            GAME_KEY,
            "left_semi",
        )
        retractions = _monthly_totals(
            game_versions.filter(col("batch") != batch_workspace.tag)
        )
        retractions = retractions.withColumns(
            {name: -col(name) for name in outcomes.TOTAL_COLUMNS}
        )
        deltas = _monthly_totals(game_versions).unionByName(retractions)
        existing = table.read().join(deltas, PARK_MONTH_KEYS, "left_semi")
        table.upsert(
            deltas.unionByName(existing)
            .groupBy(PARK_MONTH_KEYS)
            .agg(*outcomes.sum_totals())
        )

    run_stream(
        inputs.log_stream(pace.files_per_batch),
        workspace,
        "game_baselines",
        process_batch,
        pace,
    )
    game_count = col("games").alias("game_count")
    totals = workspace.keyed(*table_spec).read().filter("games > 0")
    return totals.select(
        *PARK_MONTH_KEYS, game_count, *outcomes.means(scaled_half_away)
    )


def _monthly_totals(records: DataFrame) -> DataFrame:
    """Aggregate totals by park and month, using the latest record for each game."""
    return (
        latest_per_key(records, GAME_KEY, LOG_ORDER)
        .filter("site_id IS NOT NULL")
        .groupBy("site_id", month("date").alias("month_number"))
        .agg(*outcomes.total_aggregates())
    )
