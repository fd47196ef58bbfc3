"""Weather similarity tolerances, and a binned range join that avoids comparing all pairs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, pmod, rint, sequence

from parkcast.functions.wind import bearing_gap

# The forecast columns that a similarity search matches on.
FORECAST_COLUMNS = ["high_temperature_f", "wind_speed_mph", "wind_direction_degrees"]
DELTA_COLUMNS = ["temperature_delta", "wind_speed_delta", "wind_direction_delta"]
_CELL_COLUMNS = ["_temperature_cell", "_speed_cell", "_bearing_cell"]
# Deltas are rounded to two decimals, so a match can exceed a tolerance by up to this margin.
_ROUNDING_MARGIN = 0.01


@dataclass(frozen=True)
class Tolerance:
    """Maximum differences allowed for a match, in Fahrenheit, mph and degrees of bearing."""

    temperature: int = 5
    speed: int = 5
    bearing: int = 22

    def admits(self) -> Column:
        """Check that all `DELTA_COLUMNS` are within this tolerance. Nulls never match."""
        temperature, speed, bearing = map(col, DELTA_COLUMNS)
        return (
            (temperature <= self.temperature)
            & (speed <= self.speed)
            & (bearing <= self.bearing)
        )


DEFAULT_TOLERANCE = Tolerance()


def with_deltas(pairs: DataFrame) -> DataFrame:
    """Add `DELTA_COLUMNS`: absolute differences between day conditions and `FORECAST_COLUMNS`."""

    def abs_diff(observed_col: str, forecast_col: str) -> Column:
        return rint(F.abs(col(observed_col) - col(forecast_col)) * 100) / 100

    return pairs.withColumns(
        {
            "temperature_delta": abs_diff("temp_f", "high_temperature_f"),
            "wind_speed_delta": abs_diff("wind_mph", "wind_speed_mph"),
            "wind_direction_delta": bearing_gap(
                col("bearing"), col("wind_direction_degrees")
            ),
        }
    )


def join_within_tolerance(
    forecasts: DataFrame,
    days: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    keys: Sequence[str] = ("site_id",),
    sectors_only: bool = False,
) -> DataFrame:
    """Join each forecast to the rows of `days` that share its keys and are within tolerance.

    Weather is binned into grid cells as wide as a forecast's tolerance range. A day falls in one
    cell and a forecast overlaps about eight, so an equi-join on the cell finds each match exactly
    once. Including the cell in the join key also spreads a skewed park across many tasks.

    With `sectors_only`, only the bearing is binned. Each forecast then adds two rows to the shuffle
    instead of eight, but is compared with more days. This is faster when there are many forecasts
    and few days per key.
    """
    probes, binned_days = forecasts, days
    cell_cols = _CELL_COLUMNS[-1:] if sectors_only else _CELL_COLUMNS
    dimensions = [
        ("high_temperature_f", "temp_f", tolerance.temperature),
        ("wind_speed_mph", "wind_mph", tolerance.speed),
    ]
    for cell_col, (forecast_col, observed_col, radius) in zip(
        cell_cols[:-1], dimensions
    ):
        width = max(2 * radius, 1)
        cell_ids = _overlapping_cells(forecast_col, radius + _ROUNDING_MARGIN, width)
        probes = probes.withColumn(cell_col, explode(cell_ids))
        binned_days = binned_days.withColumn(cell_col, floor(col(observed_col) / width))

    min_width = min(2 * tolerance.bearing + 1, 360)
    width = next(degrees for degrees in range(min_width, 361) if 360 % degrees == 0)
    num_sectors = 360 // width
    cell_col = cell_cols[-1]
    cell_ids = F.slice(
        _overlapping_cells("wind_direction_degrees", tolerance.bearing, width),
        1,
        num_sectors,
    )
    probes = probes.withColumn(cell_col, explode(cell_ids)).withColumn(
        cell_col, pmod(cell_col, num_sectors)
    )
    binned_days = binned_days.withColumn(
        cell_col, pmod(floor(col("bearing") / width), num_sectors)
    )

    # Force a sort-merge join: Spark estimates one probe per forecast and would broadcast millions.
    candidates = probes.join(binned_days.hint("merge"), [*keys, *cell_cols]).drop(
        *cell_cols
    )
    return with_deltas(candidates).filter(tolerance.admits())


def _overlapping_cells(center_col: str, radius: float, width: int) -> Column:
    return sequence(
        *(floor((col(center_col) + offset) / width) for offset in (-radius, radius))
    )
