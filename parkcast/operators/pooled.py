"""Similar-game lookups across all parks, using a summary whose size is independent of game count.

A *summary* holds outcome totals per `temp_f`, `wind_mph` and `bearing`. Totals within tolerance
are computed one dimension at a time, aggregating after each, so forecasts are never joined to
individual games and the cost is bounded by the range of the weather values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, explode, floor, lit, pmod, sequence, when

from parkcast.functions import outcomes
from parkcast.functions.wind import COMPASS_16
from parkcast.operators.groups import join_aggregated
from parkcast.operators.similarity import is_complete, results
from parkcast.operators.tolerance import DEFAULT_TOLERANCE, FORECAST_COLUMNS, Tolerance
from parkcast.operators.weather import CONDITION_COLUMNS

PLAUSIBLE_HIGHS = range(20, 106)
PLAUSIBLE_SPEEDS = range(36)
COMPASS_BEARINGS = [round(22.5 * point) for point in range(len(COMPASS_16))]


def build_pooled_summary(days: DataFrame) -> DataFrame:
    """Aggregate `games.game_days` into the smallest summary that is exact for integer forecasts.

    Values strictly between two consecutive integers match the same forecasts, so they share a bin.
    """
    binned_cols = {
        name: (floor(name) + ceil(name)) / 2 for name in ("temp_f", "wind_mph")
    }
    return (
        days.dropna(subset=CONDITION_COLUMNS)
        .withColumns({**binned_cols, "bearing": pmod("bearing", 360)})
        .groupBy(CONDITION_COLUMNS)
        .agg(*outcomes.sum_totals(col("copies")))
    )


def with_pooled_summary(
    targets: DataFrame, summary: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return complete targets with the count and mean outcomes of matching pairs at any park."""
    targets = targets.filter(is_complete())
    high, speed, direction = FORECAST_COLUMNS
    offsets = sequence(
        lit(-min(tolerance.bearing, 179)), lit(min(tolerance.bearing, 180))
    )
    bearing_lookup = (
        targets.select(direction)
        .distinct()
        .withColumn("turn", explode(offsets))
        .select(direction, pmod(col(direction) + col("turn"), 360).alias("bearing"))
    )
    totals = (
        summary.join(bearing_lookup, "bearing")
        .groupBy("temp_f", "wind_mph", direction)
        .agg(*outcomes.sum_totals())
        .withColumn(speed, explode(_integers_within("wind_mph", tolerance.speed)))
        .groupBy("temp_f", speed, direction)
        .agg(*outcomes.sum_totals())
        .withColumn(high, explode(_integers_within("temp_f", tolerance.temperature)))
        .groupBy(FORECAST_COLUMNS)
        .agg(*outcomes.sum_totals())
    )
    return join_aggregated(targets, totals, FORECAST_COLUMNS, "left").select(
        *targets.columns, *results()
    )


def build_forecast_grid(
    spark: SparkSession,
    highs: range = PLAUSIBLE_HIGHS,
    speeds: range = PLAUSIBLE_SPEEDS,
    bearings: Sequence[int] = COMPASS_BEARINGS,
) -> DataFrame:
    """Return the Cartesian product of the given forecast values."""
    high, speed, direction = FORECAST_COLUMNS
    return (
        spark.range(highs.start, highs.stop, highs.step)
        .select(col("id").cast("int").alias(high))
        .withColumn(speed, explode(lit(list(speeds))))
        .withColumn(direction, explode(lit(list(bearings))))
    )


def _integers_within(col_name: str, max_delta: int) -> Column:
    low = ceil(col(col_name) - max_delta)
    high = floor(col(col_name) + max_delta)
    return when(low <= high, sequence(low, high))
