"""Build and maintain the historical tables: games from logs, and their weather from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year, zeroifnull

from parkcast.functions.times import normalize_date_separators, padded_date
from parkcast.operators import archive, merges, stations
from parkcast.operators.baselines import ALL_MONTHS, PARK_MONTH_KEYS
from parkcast.operators.columns import accepted, all_not_null
from parkcast.operators.games import GAME_KEY, flag_missing_keys, with_totals
from parkcast.operators.weather import PARK_DAY_KEY, enrich
from parkcast.plans.baselines import publish_game_baselines, publish_weather_baselines
from parkcast.schemas import GAME_LOG_FIELDS
from parkcast.session import checkpoint, run_concurrently
from parkcast.sinks.formats import BY_SEASON, CSV_EMPTY_NULLS, CSV_NULL_TOKENS
from parkcast.sinks.tables import StoredTable
from parkcast.sinks.workspace import Workspace
from parkcast.sources.gamelogs import parse_games, repair_ragged_rows, with_sites
from parkcast.sources.inputs import Inputs
from parkcast.sources.responses import parse_archive


def store_logged_games(
    inputs: Inputs, workspace: Workspace, strict: bool = False
) -> DataFrame:
    """Store typed games parsed from the logs, and quarantine records with misaligned fields."""
    games = parse_games(inputs.log_lines(), inputs.parks())
    return workspace.screened("logged_games").screen(games, strict).drop("line")


def store_archive_days(
    inputs: Inputs, workspace: Workspace, strict: bool = False
) -> DataFrame:
    """Store parsed archive responses, quarantine invalid ones and return the latest daily rows."""
    responses = parse_archive(inputs.archive())
    return archive.get_latest_daily_records(
        workspace.screened("archive_responses").screen(responses, strict)
    )


def store_schedule_weather(
    inputs: Inputs, workspace: Workspace, strict: bool = False
) -> DataFrame:
    """Store the weather for every scheduled game, and quarantine dates without weather."""
    archive_days = store_archive_days(inputs, workspace, strict)
    weather = archive.schedule_weather(inputs.schedule(), archive_days)
    return workspace.screened("schedule_weather").screen(weather, strict)


def store_merged_games(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Upsert the logs into the games table, and return all games with this merge's `action`.

    The first run seeds the table from the input games. Later runs overwrite only the seasons
    present in the logs.
    """
    table = workspace.table("games", BY_SEASON)
    parsed_games = flag_missing_keys(parse_games(inputs.log_lines(), inputs.parks()))
    incoming = workspace.screened("incoming_games").replace(parsed_games)
    if table.exists():
        seasons = BY_SEASON.slices_of(incoming)
        all_games = table.read()
        existing = table.read(slices=seasons)
    else:
        seasons = None
        all_games = inputs.games()
        has_key = all_not_null(GAME_KEY)
        workspace.screened("loaded_games").replace(
            flag_missing_keys(all_games.filter(~has_key))
        )
        existing = all_games.filter(has_key)
    max_game_id = all_games.agg(F.max("game_id")).first()[0] or 0
    duplicate_keys = checkpoint(merges.find_duplicate_game_keys(existing, incoming))
    return _commit(
        table,
        merges.merge_games(existing, incoming, duplicate_keys, max_game_id),
        seasons,
    )


def store_merged_weather(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Upsert the archive into the weather table, and return all days with this merge's `action`.

    The first run seeds the table from the game-day weather. Later runs overwrite only the seasons
    present in the archive.
    """
    table = workspace.table("daily_weather", BY_SEASON)
    incoming = store_archive_days(inputs, workspace)
    seasons = BY_SEASON.slices_of(incoming) if table.exists() else None
    existing = inputs.weather() if seasons is None else table.read(slices=seasons)
    return _commit(table, merges.merge_weather(existing, incoming), seasons)


def gamelog_typed_games(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse raw game log lines into a typed game table, store it and return its main columns.

    If `strict`, a record that can't be aligned fails the job and leaves the existing table intact.
    """
    games = store_logged_games(
        Inputs(spark, data_dir), Workspace(spark, out_dir), strict
    )
    return with_totals(games).select(
        "file_name",
        "line_no",
        "site_id",
        "park_id",
        "date",
        "game_number",
        "visiting_team",
        "home_team",
        "visiting_score",
        "home_score",
        "visiting_line_score",
        "home_line_score",
        "visiting_home_runs",
        "home_home_runs",
        "attendance",
        "game_time_minutes",
        "total_runs",
        "total_home_runs",
    )


def csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Convert headerless game logs to CSV with a header and NULL for missing values.

    All other values are written unchanged. If `strict`, a record that can't be aligned with the
    header fails the job before any file is exported.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    records = with_sites(repair_ragged_rows(inputs.log_lines()), inputs.parks())
    valid_records = workspace.screened("log_records").screen(records, strict)
    return workspace.export(
        "gamestats", valid_records["site_id", *GAME_LOG_FIELDS], CSV_NULL_TOKENS
    )


def archive_request_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each park's schedule and compute the date range to request from the weather archive."""
    return archive.request_date_ranges(Inputs(spark, data_dir).schedule())


def archive_daily_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten archive responses into the latest weather record for each park and day."""
    return store_archive_days(Inputs(spark, data_dir), Workspace(spark, out_dir))


def archive_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's revision history for each day's temperature and wind."""
    return archive.build_revision_history(
        accepted(parse_archive(Inputs(spark, data_dir).archive()))
    )


def gameday_weather_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write CSV files with the archive's weather for every scheduled game.

    If `strict`, an invalid response or a date without weather fails the job before any file is
    exported.
    """
    workspace = Workspace(spark, out_dir)
    weather = store_schedule_weather(Inputs(spark, data_dir), workspace, strict)
    return workspace.export("gameday_weather", weather, CSV_EMPTY_NULLS)


def weather_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write game-day weather as CSV with US units, condition names and wind labels added."""
    weather = enrich(Inputs(spark, data_dir).weather(as_stored=True))
    return Workspace(spark, out_dir).export(
        "enriched_weather", weather, CSV_EMPTY_NULLS
    )


def weather_backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan archive requests for games with missing weather, which the similarity search skips."""
    inputs = Inputs(spark, data_dir)
    return archive.backfill_ranges(inputs.games(), inputs.weather())


def season_to_baselines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish baselines from a season's raw logs, schedules and archive responses.

    The game and weather pipelines are independent and run concurrently. An interrupted job resumes
    after its completed stages, unless the inputs have changed.
    """
    inputs = Inputs(spark, data_dir)
    fingerprint = inputs.fingerprint(
        "gamelog_lines", "ballparks", "game_dates", "archive_responses"
    )
    with Workspace(spark, out_dir).resumable("season", fingerprint) as run:

        def run_game_pipeline() -> DataFrame:
            games = store_logged_games(inputs, run).dropna(subset=["site_id", "date"])
            return publish_game_baselines(run, games)

        def run_weather_pipeline() -> DataFrame:
            weather = store_schedule_weather(inputs, run).drop("line_no")
            weather = enrich(
                weather.withColumn(
                    "date", normalize_date_separators(col("date")).cast("date")
                )
            )
            return publish_weather_baselines(
                run, run.table("enriched_weather").replace(weather)
            )

        games, weather = run_concurrently(
            spark, [run_game_pipeline, run_weather_pipeline]
        )
    return (
        games.join(weather, PARK_MONTH_KEYS, "full")
        .filter(col("month_number") != ALL_MONTHS)
        .select(
            *PARK_MONTH_KEYS,
            zeroifnull("game_count").alias("game_count"),
            "runs",
            "home_runs",
            "game_time_minutes",
            zeroifnull("record_count").alias("record_count"),
            "temperature",
            "wind_speed",
        )
    )


def games_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected game logs into the games table, keeping one row per game.

    The first run seeds the table from the input games. Later runs merge into the existing table.
    """
    return store_merged_games(
        Inputs(spark, data_dir), Workspace(spark, out_dir)
    ).select(
        *GAME_KEY,
        "action",
        "site_id",
        "visiting_team",
        "visiting_score",
        "home_score",
        "visiting_home_runs",
        "home_home_runs",
        "game_time_minutes",
    )


def weather_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised archive days into daily weather; nulls don't overwrite known values.

    The first run seeds the table from game-day weather. Later runs merge into the existing table.
    """
    return store_merged_weather(Inputs(spark, data_dir), Workspace(spark, out_dir))


def station_weather_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing weather for played and scheduled days from the park's station readings.

    Each measure is stored with its source: `archive`, `station` or `missing`.
    """
    inputs = Inputs(spark, data_dir)
    scheduled = inputs.schedule().select("site_id", padded_date(col("date")))
    days = inputs.games().select(PARK_DAY_KEY).union(scheduled).dropna().distinct()
    archive_days = archive.get_latest_daily_records(
        accepted(parse_archive(inputs.archive()))
    )
    station_days = stations.compute_daily_measures(inputs.readings(), inputs.parks())
    filled = merges.backfill_measures(
        days, merges.merge_weather(inputs.weather(), archive_days), station_days
    )
    return Workspace(spark, out_dir).table("filled_weather", BY_SEASON).replace(filled)


def _commit(
    table: StoredTable, merged: DataFrame, seasons: list[int] | None
) -> DataFrame:
    """Overwrite the merged `seasons` (all if None); return all rows, other seasons as `kept`."""
    written = table.replace_slices(merged)
    if seasons is None:
        return written
    action = when(year("date").isin(seasons), col("action")).otherwise("kept")
    return table.read().withColumn("action", action)
