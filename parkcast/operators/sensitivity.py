"""Measure the reliability of similar-game results and their sensitivity to the tolerances.

See `similarity` for the definitions of targets, queries, pairs and `days`.
"""

from collections.abc import Sequence
from dataclasses import astuple, fields
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    month,
    nvl2,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from parkcast.functions import outcomes
from parkcast.operators.games import with_totals
from parkcast.operators.groups import join_aggregated
from parkcast.operators.similarity import QUERY_KEY, is_complete, questions
from parkcast.operators.tolerance import (
    DEFAULT_TOLERANCE,
    DELTA_COLUMNS,
    Tolerance,
    join_within_tolerance,
)
from parkcast.operators.weather import CONDITION_COLUMNS, PARK_DAY_KEY, weather_days
from parkcast.session import checkpoint

SWEEP_TOLERANCES = [
    Tolerance(*limits) for limits in product((3, 5, 10), (3, 5, 10), (11, 22, 45))
]
WIDENING_TOLERANCES = [
    Tolerance(5 + 2 * step, 5 + step, 22 + 11 * step) for step in range(11)
]


def with_counting_bias(
    targets: DataFrame, days: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return complete targets with match counts and mean outcomes, both per pair and per game."""
    weights = {"pair": col("copies"), "game": lit(1)}

    def weighted_sum(name: str, unit: str) -> Column:
        return F.sum(col(name) * weights[unit])

    agg_exprs = [weighted_sum("games", unit).alias(f"{unit}_count") for unit in weights]
    for name, unit in product(("runs", "home_runs"), weights):
        mean = try_divide(
            weighted_sum(f"{name}_sum", unit), weighted_sum(f"{name}_count", unit)
        )
        agg_exprs.append(mean.alias(f"{name}_by_{unit}"))
    stats = (
        join_within_tolerance(questions(targets), days, tolerance)
        .groupBy(QUERY_KEY)
        .agg(*agg_exprs)
    )
    targets_with_stats = join_aggregated(
        targets.filter(is_complete()), stats, QUERY_KEY, "left"
    )
    return targets_with_stats.fillna(0, [f"{unit}_count" for unit in weights])


def with_run_distribution(
    targets: DataFrame,
    games: DataFrame,
    weather: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return complete targets with the mean, standard error and exact quartiles of total runs.

    Quartiles come from a histogram of run totals, so no task holds all games matching a query.
    """
    histogram = (
        join_within_tolerance(
            questions(targets), _daily_run_histogram(games, weather), tolerance
        )
        .groupBy(*QUERY_KEY, "total_runs")
        .agg(F.sum("count").alias("count"))
    )
    runs = col("total_runs")
    count = col("count")
    total_games = col("games")
    query_window = Window.partitionBy(QUERY_KEY)
    histogram = histogram.withColumns(
        {
            "games": F.sum(count).over(query_window),
            "mean_runs": F.sum(runs * count).over(query_window)
            / F.sum(count).over(query_window),
            "games_up_to": F.sum(count).over(query_window.orderBy(runs)),
        }
    )
    variance = try_divide(
        F.sum(count * (runs - col("mean_runs")) ** 2), total_games - 1
    )
    quantiles = {"min": 0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1}
    stats = histogram.groupBy(*QUERY_KEY, "games", "mean_runs").agg(
        sqrt(variance / total_games).alias("standard_error"),
        *(
            F.min(when(col("games_up_to") >= q * total_games, runs)).alias(
                f"{name}_runs"
            )
            for name, q in quantiles.items()
        ),
    )
    return join_aggregated(
        targets.filter(is_complete()), stats, QUERY_KEY, "left"
    ).fillna(0, ["games"])


def sweep_tolerances(
    targets: DataFrame,
    days: DataFrame,
    tolerances: Sequence[Tolerance] = SWEEP_TOLERANCES,
) -> DataFrame:
    """Count complete targets, matched targets and total matches per park and tolerance.

    A single join at the widest tolerance covers the whole sweep. Matches are pre-aggregated by the
    smallest limit each delta satisfies, and only those counts are tested against each tolerance.
    """
    queries = (
        targets.filter(is_complete())
        .groupBy(QUERY_KEY)
        .agg(F.count("*").alias("targets"))
    )
    limits = [list(values) for values in zip(*map(astuple, tolerances))]
    delta_bins = (
        coalesce(*(when(col(delta) <= limit, limit) for limit in sorted(set(values))))
        for delta, values in zip(DELTA_COLUMNS, limits)
    )
    pair_counts = array(
        *(F.sum(when(tol.admits(), col("pairs"))) for tol in tolerances)
    )
    match_counts = (
        join_within_tolerance(queries, days, Tolerance(*map(max, limits)))
        .withColumns(dict(zip(DELTA_COLUMNS, delta_bins)))
        .groupBy(*QUERY_KEY, *DELTA_COLUMNS)
        .agg(F.sum(col("games") * col("copies")).alias("pairs"))
        .groupBy(QUERY_KEY)
        .agg(pair_counts.alias("pairs"))
    )
    col_names = (f"{measure.name}_tolerance" for measure in fields(Tolerance))
    tolerance_cols = dict(zip(col_names, map(lit, limits)))
    return (
        queries.join(match_counts, QUERY_KEY, "left")
        .withColumns({**tolerance_cols, "pairs": coalesce("pairs", array())})
        .select("site_id", "targets", inline(arrays_zip(*tolerance_cols, "pairs")))
        .groupBy("site_id", *tolerance_cols)
        .agg(
            F.sum("targets").alias("targets"),
            F.sum(nvl2("pairs", "targets", lit(0))).alias("targets_matched"),
            F.sum(zeroifnull("pairs") * col("targets")).alias("matches"),
        )
    )


def with_widened_search(
    targets: DataFrame,
    days: DataFrame,
    steps: Sequence[Tolerance] = WIDENING_TOLERANCES,
    min_games: int = 30,
) -> DataFrame:
    """Widen the tolerance through `steps` until each complete target matches `min_games` games.

    Adds the step index as `last_round`, whether the minimum was `reached`, and the outcome totals.
    Each join evaluates several steps. Only queries still below the minimum proceed to a wider
    join, so the wide joins only touch sparse regions of the history.
    """
    days = checkpoint(
        days.select("site_id", *CONDITION_COLUMNS, *outcomes.TOTAL_COLUMNS)
    )
    final_step = len(steps) - 1
    pending, resolved = questions(targets), None
    for max_step in sorted({0, final_step // 3, final_step}):
        totals = _first_sufficient_step(pending, days, steps[: max_step + 1], min_games)
        if max_step < final_step:
            totals = checkpoint(totals)
            pending = totals.filter("NOT reached").select(QUERY_KEY)
            totals = totals.filter("reached")
        resolved = totals if resolved is None else resolved.unionByName(totals)
    return join_aggregated(targets, resolved, QUERY_KEY)


def backtest(
    games: DataFrame, weather: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute the mean absolute error per park of run predictions based on earlier games.

    Compares two predictors: the mean of earlier games in similar weather and the mean of earlier
    games in the same calendar month. Only games with both predictions are scored. Games on the
    same day share their predictions, so these are computed per day.
    """
    runs, count = col("total_runs"), col("count")
    day_window = Window.partitionBy(PARK_DAY_KEY)
    histogram = checkpoint(
        _daily_run_histogram(games, weather).withColumns(
            {
                "day_games": F.sum(count).over(day_window),
                "day_runs": F.sum(runs * count).over(day_window),
                "is_lowest": runs == F.min(runs).over(day_window),
            }
        )
    )

    # Keep one row per park day (the lowest score), so the number of dates bounds the self-join.
    days = histogram.filter("is_lowest")
    queries = days.select("site_id", *CONDITION_COLUMNS, "date").toDF(*QUERY_KEY, "day")
    weather_predictions = (
        join_within_tolerance(queries, days, tolerance, sectors_only=True)
        .filter("date < day")
        .groupBy("site_id", col("day").alias("date"))
        .agg((F.sum("day_runs") / F.sum("day_games")).alias("similar"))
    )
    history_window = (
        Window.partitionBy("site_id", month("date"))
        .orderBy(unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    monthly_mean = F.sum(runs * count).over(history_window) / F.sum(count).over(
        history_window
    )
    scored_count = when(isnotnull("similar") & isnotnull("monthly"), count)
    return (
        histogram.withColumn("monthly", monthly_mean)
        .join(weather_predictions, PARK_DAY_KEY, "left")
        .groupBy("site_id")
        .agg(
            F.sum(count).alias("games"),
            zeroifnull(F.sum(scored_count)).alias("scored_games"),
            *(
                (
                    F.sum(scored_count * F.abs(runs - col(name))) / F.sum(scored_count)
                ).alias(f"{name}_error")
                for name in ("similar", "monthly")
            ),
        )
    )


def _daily_run_histogram(games: DataFrame, weather: DataFrame) -> DataFrame:
    """Count games per park day and `total_runs`, for days with complete weather conditions."""
    histogram = with_totals(games).groupBy(*PARK_DAY_KEY, "total_runs").count()
    days = weather_days(weather).select(*PARK_DAY_KEY, *CONDITION_COLUMNS)
    return histogram.join(days, PARK_DAY_KEY).dropna()


def _first_sufficient_step(
    queries: DataFrame, days: DataFrame, steps: Sequence[Tolerance], min_games: int
) -> DataFrame:
    first_step = coalesce(
        *(when(step.admits(), index) for index, step in enumerate(steps))
    )
    cumulative_window = Window.partitionBy(QUERY_KEY).orderBy("step")
    totals = (
        join_within_tolerance(queries, days, steps[-1])
        .groupBy(*QUERY_KEY, first_step.alias("step"))
        .agg(*outcomes.sum_totals())
        .withColumn(
            "games_before", F.sum("games").over(cumulative_window) - col("games")
        )
        .filter(col("games_before") < min_games)
        .groupBy(QUERY_KEY)
        .agg(F.max("step").alias("step"), *outcomes.sum_totals())
    )
    has_min_games = col("games") >= min_games
    last_round = when(has_min_games, col("step")).otherwise(len(steps) - 1)
    return (
        queries.join(totals, QUERY_KEY, "left")
        .fillna(0, ["games"])
        .withColumns({"last_round": last_round, "reached": has_min_games})
        .drop("step")
    )
