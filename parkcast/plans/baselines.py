"""Per-park baseline jobs: game and weather averages by month, season and rolling window."""

from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, year

from parkcast.functions import outcomes
from parkcast.operators import baselines, documents
from parkcast.operators.baselines import ALL_MONTHS, PARK_MONTH_KEYS
from parkcast.operators.roles import humidity_column
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs


def publish_game_baselines(
    workspace: Workspace, games: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite the overall and monthly game baseline tables, and each park's document."""
    stored = _write_baselines(
        workspace, "game_baselines", baselines.game_baselines(games)
    )
    workspace.documents("game_baseline").replace(documents.game_baseline(stored, as_of))
    return stored


def publish_weather_baselines(
    workspace: Workspace, weather: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite the overall and monthly weather baseline tables, and each park's document."""
    stored = _write_baselines(
        workspace, "weather_baselines", baselines.weather_baselines(weather)
    )
    baseline_docs = documents.weather_baseline(
        stored, humidity_column(weather.columns), as_of
    )
    workspace.documents("weather_baseline").replace(baseline_docs)
    return stored


def game_baseline_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Store and publish each park's overall and monthly runs, home runs and game length."""
    return publish_game_baselines(
        Workspace(spark, out_dir), Inputs(spark, data_dir).games(), as_of
    )


def weather_baseline_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Store and publish each park's overall and monthly game-day weather."""
    weather = Inputs(spark, data_dir).weather(as_stored=True)
    return publish_weather_baselines(Workspace(spark, out_dir), weather, as_of)


def rolling_game_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day mean outcomes for each park and game date."""
    return baselines.trailing_baseline(Inputs(spark, data_dir).games())


def game_baseline_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seasons_per_commit: int | None = None,
) -> DataFrame:
    """Add new games to the stored monthly baselines, and return the cumulative baseline by season.

    The table stores totals by season with the maximum `game_id` as a high-water mark, so it needs
    no separate state. IDs are assigned in load order, so only new seasons and IDs above a season's
    mark are read; this includes late-arriving games and new parks. They are appended in one commit,
    or in several if `seasons_per_commit` is set, so that a backfill can be resumed.
    """
    table = Workspace(spark, out_dir).table("totals_by_season")
    games = Inputs(spark, data_dir).games()
    if table.exists():
        for season, max_game_id in (
            table.read().groupBy("season").max("last_game_id").collect()
        ):
            in_season = col("date").between(date(season, 1, 1), date(season, 12, 31))
            games = games.filter(~in_season | (col("game_id") > max_game_id))

    batches = [games]
    if seasons_per_commit:
        seasons = sorted(
            row[0] for row in games.select(year("date")).dropna().distinct().collect()
        )
        batches = [
            games.filter(
                col("date").between(date(group[0], 1, 1), date(group[-1], 12, 31))
            )
            for group in batched(seasons, seasons_per_commit)
        ] or batches
    for batch in batches:
        table.append(baselines.season_totals(batch))
    game_count = col("games").alias("game_count")
    totals = baselines.running_totals(table.read())
    return totals.select(*PARK_MONTH_KEYS, "season", game_count, *outcomes.means())


def _write_baselines(workspace: Workspace, table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite the `scope=overall` and `scope=monthly` partitions together, in a single pass."""
    scope = when(col("month_number") == ALL_MONTHS, "overall").otherwise("monthly")
    return (
        workspace.table(table_name)
        .replace(df.withColumn("scope", scope), ["scope"])
        .drop("scope")
    )
