"""Additive sums and counts of game outcomes, which roll up to any grain before computing means."""

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

# Maps each published mean to its source column in the game data.
OUTCOMES = {
    "runs": "total_runs",
    "home_runs": "total_home_runs",
    "game_time_minutes": "game_time_minutes",
}
TOTAL_COLUMNS = [
    "games",
    *(f"{outcome}_{stat}" for outcome in OUTCOMES for stat in ("sum", "count")),
]


def total_aggregates() -> list[Column]:
    """Return aggregate expressions that compute `TOTAL_COLUMNS` from game rows."""
    aggregates = [count("*").alias("games")]
    for outcome, column in OUTCOMES.items():
        aggregates += [
            F.sum(column).alias(f"{outcome}_sum"),
            count(column).alias(f"{outcome}_count"),
        ]
    return aggregates


def sum_totals(weight: Column | None = None) -> list[Column]:
    """Return aggregate expressions that sum `TOTAL_COLUMNS`, optionally weighted by `weight`."""
    return [
        F.sum(name if weight is None else col(name) * weight).alias(name)
        for name in TOTAL_COLUMNS
    ]


def sum_totals_over_window(window: WindowSpec) -> dict[str, Column]:
    """Sum each of `TOTAL_COLUMNS` over a window frame."""
    return {name: F.sum(name).over(window) for name in TOTAL_COLUMNS}


def means(rounding: Callable[[Column], Column] | None = None) -> list[Column]:
    """Compute each outcome's mean from `TOTAL_COLUMNS`, or null if it has no values."""
    ratios = {name: try_divide(f"{name}_sum", f"{name}_count") for name in OUTCOMES}
    return [
        (rounding(ratio) if rounding else ratio).alias(name)
        for name, ratio in ratios.items()
    ]
