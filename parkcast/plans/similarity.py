"""Similarity search jobs that match forecasts to historical games played in similar weather."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from parkcast.functions import outcomes
from parkcast.operators import (
    comparisons,
    documents,
    forecasts,
    pooled,
    sensitivity,
    similarity,
)
from parkcast.operators.baselines import game_baselines
from parkcast.operators.columns import accepted
from parkcast.operators.games import (
    GAME_KEY,
    flag_missing_keys,
    game_days,
    join_deduplicated_weather,
)
from parkcast.operators.groups import latest_per_key, join_aggregated
from parkcast.operators.ledger import select_game_day_targets, score_predictions
from parkcast.operators.merges import LOG_ORDER
from parkcast.operators.nearest import choose_grid_depth, nearest
from parkcast.operators.similarity import QUERY_KEY, RESULT_COLUMNS
from parkcast.operators.tolerance import DEFAULT_TOLERANCE, DELTA_COLUMNS, Tolerance
from parkcast.operators.weather import CONDITION_COLUMNS, PARK_DAY_KEY, weather_days
from parkcast.plans.forecasts import publish_today_forecasts
from parkcast.session import checkpoint
from parkcast.sinks.workspace import Workspace
from parkcast.sources.gamelogs import parse_games
from parkcast.sources.inputs import Inputs


def publish_similarity(
    history: tuple[DataFrame, DataFrame],
    workspace: Workspace,
    name: str,
    targets: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    strict: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite the `name` documents with one per complete target, keyed by its first column.

    `history` is a (games, weather) tuple. Incomplete targets are quarantined or, if `strict`,
    fail the job before anything is published.
    """
    targets_table = workspace.screened(f"{name}_targets")
    complete_targets = targets_table.screen(similarity.flag_incomplete(targets), strict)
    if workspace.documents(name).is_done():
        return workspace.documents(name).read()
    games, weather = similarity.prefilter_history(complete_targets, *history, tolerance)
    summaries, recent_matches = similarity.get_summary_and_recent_matches(
        complete_targets, games, weather, tolerance
    )
    similarity_docs = documents.similarity(
        summaries, recent_matches, targets.columns[0], tolerance, as_of
    )
    return workspace.documents(name).replace(similarity_docs)


def similarity_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish the outcomes of past similar-weather games at each forecast's park."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    published = publish_similarity(
        inputs.history(),
        workspace,
        "similarity",
        inputs.targets(),
        tolerance,
        strict,
        as_of,
    )
    return published.select(
        "target_id",
        "site_id",
        col("criteria.temperature_f.target").alias("high_temperature_f"),
        col("criteria.wind_speed_mph.target").alias("wind_speed_mph"),
        col("criteria.wind_direction_degrees.target").alias("wind_direction_degrees"),
        *documents.similarity_columns(),
    )


def forecast_to_similar_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse_forecasts: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish forecasts from raw responses, then find and publish their similar games.

    The two stages share only the forecast documents. With `reuse_forecasts`, only the second stage
    runs, on the documents already in `out_dir`. If `strict`, an unusable refresh or incomplete
    forecast fails the job before anything is published.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    if not reuse_forecasts:
        publish_today_forecasts(inputs, workspace, strict)
    targets = documents.extract_targets(workspace.documents("today_forecast").read())
    published = publish_similarity(
        inputs.history(), workspace, "refresh_similarity", targets, strict=strict
    )
    match_count = col("matched_game_count")
    status = (
        when(match_count > 0, "matched")
        .when(match_count == 0, "no_match")
        .otherwise("incomplete")
    )
    results = published.select("refresh_id", *documents.similarity_columns())
    return targets.join(results, "refresh_id", "left").select(
        "refresh_id", *QUERY_KEY, status.alias("status"), *RESULT_COLUMNS
    )


def similar_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cards that compare similar-weather games with the park's monthly average."""
    inputs = Inputs(spark, data_dir)
    return _build_similarity_cards(
        inputs, _load_targets_with_timezone(inputs), "target_id"
    )


def game_prediction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each newly logged game to that day's cards, and evaluate their predictions."""
    inputs = Inputs(spark, data_dir)
    logged_games = accepted(
        flag_missing_keys(parse_games(inputs.log_lines(), inputs.parks()))
    )
    cards = _build_similarity_cards(
        inputs,
        select_game_day_targets(_load_targets_with_timezone(inputs)),
        *PARK_DAY_KEY,
        "target_id",
    )
    return score_predictions(latest_per_key(logged_games, GAME_KEY, LOG_ORDER), cards)


def similar_games_by_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each forecast's similar games, matching on daily highs instead of daily means."""
    inputs = Inputs(spark, data_dir)
    days = game_days(*inputs.history(), temperature="temperature_2m_max")
    summaries = similarity.with_summary(
        inputs.targets().filter(similarity.is_complete()), days
    )
    return summaries.select("target_id", "site_id", *RESULT_COLUMNS)


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every past game at the park within tolerance of each forecast, with weather deltas."""
    inputs = Inputs(spark, data_dir)
    matches = similarity.find_all_matches(
        inputs.targets(), inputs.games(), inputs.weather()
    )
    return matches.select("target_id", "game_id", "date", *DELTA_COLUMNS)


def recent_similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent similar-weather games for each forecast."""
    inputs = Inputs(spark, data_dir)
    targets = inputs.targets().select("target_id", *QUERY_KEY)
    recent_matches = similarity.find_recent_matches(
        targets, inputs.games(), inputs.weather()
    )
    return join_aggregated(targets, recent_matches, QUERY_KEY).drop(*QUERY_KEY)


def outlook_similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity search for all three outlook days of every refresh."""
    inputs = Inputs(spark, data_dir)
    outlook_days = forecasts.explode_periods(
        inputs.refreshes(), forecasts.outlook_periods(col("periods"))
    )
    targets = outlook_days.selectExpr(
        "refresh_id",
        "position AS day_no",
        "site_id",
        "period.temperature AS high_temperature_f",
        "wind_speed_mph",
        "wind_direction_degrees",
    )
    return similarity.with_summary(checkpoint(targets), _days(inputs))


def doubleheader_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecast's averages when games count once versus once per weather row."""
    inputs = Inputs(spark, data_dir)
    targets = inputs.targets().select("target_id", *QUERY_KEY)
    return sensitivity.with_counting_bias(targets, _days(inputs)).drop(*QUERY_KEY)


def similar_games_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and uncertainty of runs in each forecast's similar games."""
    inputs = Inputs(spark, data_dir)
    targets = inputs.targets().select("target_id", *QUERY_KEY)
    return sensitivity.with_run_distribution(
        targets, inputs.games(), inputs.weather()
    ).drop(*QUERY_KEY)


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecasts with similar games per park under each of 27 tolerance settings."""
    inputs = Inputs(spark, data_dir)
    return sensitivity.sweep_tolerances(inputs.targets(), _days(inputs))


def adaptive_tolerance_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively widen the tolerances, aiming for 30 similar games per forecast."""
    inputs = Inputs(spark, data_dir)
    results = sensitivity.with_widened_search(inputs.targets(), _days(inputs))
    return results.select(
        "target_id", "last_round", "reached", "games", *outcomes.means()
    ).drop("game_time_minutes")


def similarity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest run predictions from similar-weather games against each park's monthly baseline."""
    inputs = Inputs(spark, data_dir)
    return sensitivity.backtest(inputs.games(), inputs.weather())


def nearest_weather_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the park's ten games closest in weather to each forecast, with no distance limit."""
    inputs = Inputs(spark, data_dir)
    games = join_deduplicated_weather(inputs.games(), inputs.weather())
    games = games.select(*PARK_DAY_KEY, *CONDITION_COLUMNS, "game_id", "total_runs")
    neighbours = nearest(
        inputs.targets(), games, ["site_id"], [desc("date"), "game_id"]
    )
    return neighbours.select(
        "target_id", "position", "game_id", "date", "distance", "total_runs"
    )


def analog_days_approx(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Find the `limit` game days across all parks with the closest weather to each forecast."""
    inputs = Inputs(spark, data_dir)
    weather = inputs.weather()
    days = weather_days(weather).select(*PARK_DAY_KEY, *CONDITION_COLUMNS)
    targets = inputs.targets().drop("site_id")
    neighbours = nearest(
        targets,
        days,
        [],
        PARK_DAY_KEY,
        limit,
        choose_grid_depth(weather.count(), limit),
    )
    return neighbours.select("target_id", "position", *PARK_DAY_KEY, "distance")


def similar_games_all_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each forecast's similar games across all parks, for parks with little history."""
    inputs = Inputs(spark, data_dir)
    summary = pooled.build_pooled_summary(_days(inputs))
    return pooled.with_pooled_summary(inputs.targets(), summary).select(
        "target_id", *RESULT_COLUMNS
    )


def similarity_lookup_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Precompute all-park results for every plausible forecast as a static page's lookup table."""
    summary = pooled.build_pooled_summary(_days(Inputs(spark, data_dir)))
    grid = pooled.with_pooled_summary(pooled.build_forecast_grid(spark), summary)
    return Workspace(spark, out_dir).table("similarity_lookup").replace(grid)


def similar_games_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse_summary: bool = False,
) -> DataFrame:
    """Run all-park queries on a stored summary whose size is bounded by the weather value range.

    With `reuse_summary`, the summary already in `out_dir` is used and no games are read. The
    results are then estimates, since they exclude games loaded after the summary was built.
    """
    inputs = Inputs(spark, data_dir)
    table = Workspace(spark, out_dir).table("weather_summary")
    summary = (
        table.read()
        if reuse_summary
        else table.replace(pooled.build_pooled_summary(_days(inputs)))
    )
    return pooled.with_pooled_summary(inputs.targets(), summary).selectExpr(
        "target_id",
        "matched_game_count AS estimated_count",
        "runs AS estimated_runs",
        "game_time_minutes AS estimated_minutes",
    )


def _days(inputs: Inputs) -> DataFrame:
    return game_days(inputs.games(), inputs.weather())


def _load_targets_with_timezone(inputs: Inputs) -> DataFrame:
    timezones = inputs.parks().select("site_id", "timezone")
    return (
        inputs.targets()
        .filter(similarity.is_complete())
        .join(timezones, "site_id", "left")
    )


def _build_similarity_cards(
    inputs: Inputs, targets: DataFrame, *keys: str
) -> DataFrame:
    monthly_baselines = game_baselines(inputs.games())
    with_baseline = comparisons.with_month_baseline(
        similarity.with_summary(targets, _days(inputs)),
        col("generated_at"),
        monthly_baselines.select(
            "site_id", "month_number", "month", *outcomes.OUTCOMES
        ),
        "baseline",
    )
    return comparisons.similarity_cards(with_baseline, *keys)
