"""Find and summarise past games played at a park in weather similar to a forecast.

A *target* is any row with a `site_id` and the three `FORECAST_COLUMNS`. Targets often repeat, so
each distinct *query* is evaluated once and the results are joined back. A *pair* is a game joined
to one of its weather rows. The `days` argument is always the output of `games.game_days`.

The forecast high is compared with the daily mean temperature, and the forecast wind with the
daily maximum. Build `days` from `temperature_2m_max` to compare against daily highs instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from parkcast.functions import outcomes
from parkcast.functions.rounding import half_even
from parkcast.functions.units import celsius_at, kmh_at
from parkcast.operators.columns import all_not_null, flag_invalid_rows
from parkcast.operators.games import game_days, join_game_weather, with_totals
from parkcast.operators.groups import (
    evenly,
    join_aggregated,
    repeat_rows,
    top_n_per_key,
)
from parkcast.operators.tolerance import (
    DEFAULT_TOLERANCE,
    DELTA_COLUMNS,
    FORECAST_COLUMNS,
    Tolerance,
    join_within_tolerance,
)
from parkcast.operators.weather import (
    CONDITION_COLUMNS,
    MEAN_TEMPERATURE,
    PARK_DAY_KEY,
    WIND_SPEED,
    weather_days,
)
from parkcast.session import checkpoint

QUERY_KEY = ["site_id", *FORECAST_COLUMNS]
RESULT_COLUMNS = ["matched_game_count", *outcomes.OUTCOMES]
RECENT_LIMIT = 10
GAMES_PER_SLICE = 500
_DETAIL_COLUMNS = ["game_id", "date", *CONDITION_COLUMNS, *outcomes.OUTCOMES.values()]


def is_complete() -> Column:
    """Check that all three forecast values are non-null. Zero counts as a valid value."""
    return all_not_null(FORECAST_COLUMNS)


def flag_incomplete(targets: DataFrame) -> DataFrame:
    """Set `problem` on targets with an incomplete forecast, unless it is already set."""
    return flag_invalid_rows(targets, ~is_complete(), "incomplete forecast")


def questions(targets: DataFrame) -> DataFrame:
    """Return the distinct query keys of the complete targets."""
    return targets.filter(is_complete()).select(QUERY_KEY).distinct()


def prefilter_history(
    targets: DataFrame,
    games: DataFrame,
    weather: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> tuple[DataFrame, DataFrame]:
    """Filter games and weather to the park, temperature and wind ranges the targets can match.

    The bounds are literals on the stored metric-unit columns, which enables predicate pushdown.
    With only a few forecasts, most of a long history is never read.
    """
    min_max_exprs = (array(F.min(name), F.max(name)) for name in QUERY_KEY[:3])
    site_bounds, temp_bounds, wind_bounds = (
        targets.filter(is_complete()).agg(*min_max_exprs).first()
    )
    if None in site_bounds:
        return games.limit(0), weather.limit(0)

    def in_range(
        name: str, bounds: list[int], margin: int, to_metric: Callable[[float], float]
    ) -> Column:
        # Pad by one unit to allow for the rounding applied before the exact tolerance check.
        return col(name).between(
            to_metric(bounds[0] - margin - 1), to_metric(bounds[1] + margin + 1)
        )

    site_filter = col("site_id").between(*site_bounds)
    temp_filter = in_range(
        MEAN_TEMPERATURE, temp_bounds, tolerance.temperature, celsius_at
    )
    wind_filter = in_range(WIND_SPEED, wind_bounds, tolerance.speed, kmh_at)
    return games.filter(site_filter), weather.filter(
        site_filter & temp_filter & wind_filter
    )


def find_all_matches(
    targets: DataFrame,
    games: DataFrame,
    weather: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Join each target to every matching pair, across all parks if there is no `site_id` column.

    Queries are joined to days first, and only the matches are expanded to games and targets.
    Skewed days with many games are salted to spread their output across tasks.
    """
    site_keys = [name for name in ["site_id"] if name in targets.columns]
    query_cols = [*site_keys, *FORECAST_COLUMNS]
    skewed_days = (
        games.groupBy(PARK_DAY_KEY)
        .agg(ceil(count("*") / GAMES_PER_SLICE).alias("slices"))
        .filter("slices > 1")
    )
    num_salts = coalesce("slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = (
            join_aggregated(df, skewed_days, PARK_DAY_KEY, "left")
            .withColumn("slice", salt)
            .drop("slices")
        )
        return evenly(df, [*PARK_DAY_KEY, "slice"])

    days = weather_days(weather).select(*PARK_DAY_KEY, *CONDITION_COLUMNS)
    matched_days = join_within_tolerance(
        targets.select(query_cols).distinct(), days, tolerance, site_keys
    )
    pairs = join_game_weather(games, weather).drop(*CONDITION_COLUMNS)
    matches = add_salt(matched_days, explode(sequence(lit(0), num_salts - 1))).join(
        add_salt(pairs, pmod(F.hash("game_id"), num_salts)), [*PARK_DAY_KEY, "slice"]
    )
    return targets.join(matches.drop("slice"), query_cols)


def with_summary(
    targets: DataFrame,
    days: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    dedupe_weather: bool = False,
) -> DataFrame:
    """Add the `RESULT_COLUMNS`: the number of matching pairs and their mean outcomes.

    Unmatched targets get a count of 0 and null means; incomplete targets get all nulls. With
    `dedupe_weather`, each game counts once instead of once per duplicate weather row.
    """
    totals = (
        join_within_tolerance(questions(targets), days, tolerance)
        .groupBy(QUERY_KEY)
        .agg(*outcomes.sum_totals(None if dedupe_weather else col("copies")))
    )
    return join_aggregated(targets, totals, QUERY_KEY, "left").select(
        *targets.columns, *results()
    )


def results() -> list[Column]:
    """Build the `RESULT_COLUMNS` expressions for targets left-joined to their match totals."""
    match_count = when(is_complete(), zeroifnull("games"))
    return [match_count.alias("matched_game_count"), *outcomes.means(half_even)]


def find_recent_matches(
    targets: DataFrame,
    games: DataFrame,
    weather: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    limit: int = RECENT_LIMIT,
) -> DataFrame:
    """Return the latest matching pairs per query with their `position`, lowest game ID on ties.

    A day contributes at most `limit` rows, so its games and weather duplicates are each capped at
    `limit` before the tolerance join.
    """
    candidates = top_n_per_key(
        with_totals(games), PARK_DAY_KEY, ["game_id"], limit
    ).drop("position")
    pairs = repeat_rows(
        candidates.join(weather_days(weather), PARK_DAY_KEY),
        least("copies", lit(limit)),
    )
    matches = join_within_tolerance(
        questions(targets), pairs.select("site_id", *_DETAIL_COLUMNS), tolerance
    )
    recent_matches = top_n_per_key(matches, QUERY_KEY, [desc("date"), "game_id"], limit)
    return recent_matches.select(
        *QUERY_KEY, "position", *_DETAIL_COLUMNS, *DELTA_COLUMNS
    )


def get_summary_and_recent_matches(
    targets: DataFrame,
    games: DataFrame,
    weather: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    limit: int = RECENT_LIMIT,
) -> tuple[DataFrame, DataFrame]:
    """Return the results of `with_summary` and `find_recent_matches` from one tolerance join.

    Queries are joined to park days once. Only each query's totals and latest `limit` days are
    checkpointed, and individual games are looked up only for those days.
    """
    matches = join_within_tolerance(
        questions(targets), game_days(games, weather), tolerance
    )
    query_window = Window.partitionBy(QUERY_KEY)
    totals = {
        name: F.sum(col(name) * col("copies")).over(query_window)
        for name in outcomes.TOTAL_COLUMNS
    }
    day_cols = [*QUERY_KEY, "date", "copies", *CONDITION_COLUMNS, *DELTA_COLUMNS]
    matches_with_totals = matches.select(
        *day_cols, *outcomes.TOTAL_COLUMNS
    ).withColumns(totals)
    latest_days = checkpoint(
        top_n_per_key(matches_with_totals, QUERY_KEY, [desc("date")], limit)
    )

    query_totals = latest_days.filter("position = 1").select(
        *QUERY_KEY, *outcomes.TOTAL_COLUMNS
    )
    summaries = targets.join(query_totals, QUERY_KEY, "left").select(
        *targets.columns, *results()
    )
    matched_games = with_totals(games).join(
        latest_days.select(PARK_DAY_KEY).distinct(), PARK_DAY_KEY, "left_semi"
    )
    candidates = top_n_per_key(matched_games, PARK_DAY_KEY, ["game_id"], limit).drop(
        "position"
    )
    pairs = latest_days.select(day_cols).join(candidates, PARK_DAY_KEY)
    pairs = repeat_rows(pairs, least("copies", lit(limit)))
    recent_matches = top_n_per_key(pairs, QUERY_KEY, [desc("date"), "game_id"], limit)
    return summaries, recent_matches.select(
        *QUERY_KEY, "position", *_DETAIL_COLUMNS, *DELTA_COLUMNS
    )
