"""Tests for formatting differences from the monthly average, including rounding edge cases."""

from pyspark.sql.functions import col, expr, when

from parkcast.operators import comparisons
from tests.support import create_df, collect_sorted_rows


def test_temperature_trend(spark):
    cases = [
        (1, 46, 36.7),
        (2, 50, 52.5),
        (3, 50, 50.04),
        (4, 50, 47.54),
        (5, 50, None),
    ]
    df = create_df(
        spark, "month_number int, temperature_f int, baseline_f double", cases
    )
    trend_df = comparisons.with_temperature_trend(df)
    assert collect_sorted_rows(trend_df, "month_number", "degrees", "caption") == [
        (1, 9, "above January average"),
        (2, 2, "below February average"),
        (3, 0, "above March average"),
        (4, 3, "above April average"),
        (5, None, None),
    ]


def test_similarity_cards(spark):
    schema = "matched_game_count bigint, runs double, home_runs double, game_time_minutes double"
    df = create_df(
        spark,
        schema,
        [(0, None, None, None), (2, 9.0, 2.0, None), (3, 9.25, 1.96, 158.0)],
    )
    july_baseline = expr(
        "struct('July' AS month, 9D AS runs, 2D AS home_runs, 170D AS game_time_minutes)"
    )
    with_baseline_df = df.withColumn(
        "baseline", when(col("matched_game_count") != 2, july_baseline)
    )
    cards_df = comparisons.similarity_cards(with_baseline_df, "matched_game_count")
    assert set(collect_sorted_rows(cards_df, "description", "caption")) == {
        ("No similar games found", "July historical average"),
        (
            "Compared with this month's average from 2 similar games",
            "Historical average for this month",
        ),
        ("0.3 above July average from 3 similar games", "July historical average"),
        ("0 below July average from 3 similar games", "July historical average"),
        ("12 min below July average from 3 similar games", "July historical average"),
    }
