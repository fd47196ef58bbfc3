"""Merge a new season into the stored history, and run the similarity search on the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from parkcast.functions.outcomes import OUTCOMES
from parkcast.operators import comparisons, documents, similarity
from parkcast.operators.baselines import PARK_MONTH_KEYS
from parkcast.operators.games import GAME_KEY
from parkcast.operators.groups import join_aggregated
from parkcast.operators.similarity import QUERY_KEY
from parkcast.operators.tolerance import join_within_tolerance
from parkcast.operators.weather import PARK_DAY_KEY, weather_days
from parkcast.plans.baselines import publish_game_baselines, publish_weather_baselines
from parkcast.plans.history import store_merged_games, store_merged_weather
from parkcast.plans.similarity import publish_similarity
from parkcast.session import run_concurrently
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs


def season_to_similarity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse_history: bool = False,
) -> DataFrame:
    """Merge new logs and archive days into the stored history, then publish all reports from it.

    For each complete forecast, return its similar-game summary, the number of matches added by the
    logs and the park's monthly averages. With `reuse_history`, only the reports run, on the tables
    in `out_dir`. An interrupted job resumes after its completed stages, unless the inputs changed.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    history_tables = workspace.table("games"), workspace.table("daily_weather")
    fingerprints = [inputs.fingerprint("gamestats", "ballparks", "forecast_targets")]
    if reuse_history:
        fingerprints += [
            version.folder.name
            for table in history_tables
            for version in table.versions()
        ]
    else:
        fingerprints += inputs.fingerprint(
            "gameday_weather", "gamelog_lines", "archive_responses"
        )

    with workspace.resumable("history", fingerprints) as run:
        if not reuse_history:
            merges = store_merged_games, store_merged_weather
            run_concurrently(spark, (partial(merge, inputs, run) for merge in merges))
        games, weather = (table.read() for table in history_tables)
        published, monthly_baselines, _ = run_concurrently(
            spark,
            [
                lambda: publish_similarity(
                    (games, weather), run, "similarity", inputs.targets()
                ),
                lambda: publish_game_baselines(run, games),
                lambda: publish_weather_baselines(run, weather),
            ],
        )

    targets = workspace.screened("similarity_targets").read()
    results = (
        join_aggregated(
            targets,
            _summarise_new_matches(targets, games, weather, inputs.games()),
            QUERY_KEY,
            "left",
        )
        .join(
            published.select("target_id", *documents.similarity_columns()), "target_id"
        )
        .join(inputs.parks().select("site_id", "timezone"), "site_id", "left")
    )
    monthly_baselines = monthly_baselines.select(*PARK_MONTH_KEYS, *OUTCOMES)
    return comparisons.with_month_baseline(
        results, col("generated_at"), monthly_baselines, "m"
    ).selectExpr(
        "target_id",
        "site_id",
        "matched_game_count",
        "zeroifnull(new_game_count) AS new_game_count",
        "latest_match_date",
        *OUTCOMES,
        "m.runs AS month_runs",
        "m.home_runs AS month_home_runs",
        "m.game_time_minutes AS month_minutes",
    )


def _summarise_new_matches(
    targets: DataFrame, games: DataFrame, weather: DataFrame, existing_games: DataFrame
) -> DataFrame:
    """Return the new game count and latest match date for each query with matches.

    A game is new if it is not in `existing_games`. The latest date covers all matches.
    """
    existing_keys = existing_games.select(
        *GAME_KEY, lit(True).alias("known")
    ).distinct()
    daily_counts = (
        games.join(existing_keys, GAME_KEY, "left")
        .groupBy(PARK_DAY_KEY)
        .agg(count_if(isnull("known")).alias("new_games"))
        .join(weather_days(weather), PARK_DAY_KEY)
    )
    return (
        join_within_tolerance(similarity.questions(targets), daily_counts)
        .groupBy(QUERY_KEY)
        .agg(
            F.sum("new_games").alias("new_game_count"),
            F.max("date").alias("latest_match_date"),
        )
    )
