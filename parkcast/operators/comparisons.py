"""Compare today's metrics with the park's monthly baseline and format the difference for display."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    floor,
    format_string,
    inline,
    lit,
    nvl2,
    regexp_replace,
    struct,
    when,
)

from parkcast.functions.outcomes import OUTCOMES
from parkcast.functions.rounding import half_away
from parkcast.functions.times import to_local_date, month_name
from parkcast.operators.baselines import PARK_MONTH_KEYS
from parkcast.operators.groups import join_aggregated

UNITS = {"game_time_minutes": " min"}


def with_month_baseline(
    df: DataFrame, timestamp: Column, baselines: DataFrame, output_column: str
) -> DataFrame:
    """Add the `month_number` of `timestamp` in the row's `timezone`, and its baseline as a struct.

    The struct is null where the park has no baseline for that month.
    """
    baseline_struct = struct(
        *(column for column in baselines.columns if column not in PARK_MONTH_KEYS)
    )
    rows_with_month = df.withColumn(
        "month_number", F.month(to_local_date(timestamp, col("timezone")))
    )
    return join_aggregated(
        rows_with_month,
        baselines.select(*PARK_MONTH_KEYS, baseline_struct.alias(output_column)),
        PARK_MONTH_KEYS,
        "left",
    )


def with_temperature_trend(df: DataFrame) -> DataFrame:
    """Add `trend`, integer `degrees` and `caption` comparing `temperature_f` with `baseline_f`."""
    difference = col("difference")
    trend = _direction_label(difference)
    month = month_name(col("month_number"))
    return (
        df.withColumn("difference", half_away(col("temperature_f") - col("baseline_f")))
        .withColumns(
            {
                "trend": trend,
                "degrees": F.abs(floor(difference + 0.5)).try_cast("int"),
                "caption": concat(trend, lit(" "), month, lit(" average")),
            }
        )
        .drop("difference")
    )


def similarity_cards(summaries: DataFrame, *keys: str) -> DataFrame:
    """Build a display card per row and outcome comparing similar games with the monthly `baseline`."""
    cards = (
        struct(
            lit(name).alias("metric"),
            col(name).alias("similar_mean"),
            col(f"baseline.{name}").alias("month_mean"),
            lit(UNITS.get(name, "")).alias("unit"),
        )
        for name in OUTCOMES
    )
    difference = col("similar_mean") - col("month_mean")
    magnitude_text = regexp_replace(
        format_string("%.1f", half_away(F.abs(difference))), r"\.0$", ""
    )
    comparison = nvl2(
        difference,
        format_string(
            "%s%s %s %s average",
            magnitude_text,
            "unit",
            _direction_label(difference),
            "month",
        ),
        lit("Compared with this month's average"),
    )
    description = when(
        col("matched_game_count") > 0,
        format_string("%s from %d similar games", comparison, "matched_game_count"),
    ).otherwise("No similar games found")
    caption = coalesce(
        concat("month", lit(" historical average")),
        lit("Historical average for this month"),
    )
    return summaries.select(
        *keys, "matched_game_count", "baseline.month", inline(array(*cards))
    ).select(
        *keys,
        "metric",
        "similar_mean",
        "month_mean",
        description.alias("description"),
        caption.alias("caption"),
    )


def _direction_label(difference: Column) -> Column:
    return when(difference >= 0, "above").when(difference < 0, "below")
