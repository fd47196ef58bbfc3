"""Score each card's prediction (above or below the monthly average) against actual outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct, when

from parkcast.functions.outcomes import OUTCOMES
from parkcast.functions.times import instant, to_local_date
from parkcast.operators.games import GAME_KEY, with_totals
from parkcast.operators.groups import latest_per_key
from parkcast.operators.weather import PARK_DAY_KEY


def select_game_day_targets(targets: DataFrame) -> DataFrame:
    """Return the latest target per park and local `date`, generated on or before that date."""
    timezone = col("timezone")
    targets_with_date = targets.withColumn(
        "date", to_local_date(instant(col("forecast_date")), timezone)
    )
    eligible_targets = targets_with_date.filter(
        to_local_date(col("generated_at"), timezone) <= col("date")
    )
    return latest_per_key(eligible_targets, PARK_DAY_KEY, ["generated_at", "target_id"])


def score_predictions(games: DataFrame, cards: DataFrame) -> DataFrame:
    """Unpivot each game's three outcomes, join the park's card for that day and add a `verdict`."""
    outcome_structs = (
        struct(lit(name).alias("metric"), col(column).alias("actual"))
        for name, column in OUTCOMES.items()
    )
    is_correct = expr("(actual >= month_mean) = (similar_mean >= month_mean)")
    verdict = (
        when(isnull("target_id"), "no_forecast")
        .when(is_correct, "right")
        .when(~is_correct, "wrong")
        .otherwise("unscored")
    )
    output_columns = [
        "metric",
        "site_id",
        "target_id",
        "actual",
        "similar_mean",
        "month_mean",
    ]
    return (
        with_totals(games)
        .select(*GAME_KEY, "site_id", inline(array(*outcome_structs)))
        .join(cards, [*PARK_DAY_KEY, "metric"], "left")
        .select(*GAME_KEY, *output_columns, verdict.alias("verdict"))
    )
