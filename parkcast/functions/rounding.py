"""Rounding modes for published metrics.

Spark's `round` and `bround` use a double's shortest decimal representation, so they treat 2.675 as
a tie although its binary value is slightly lower. Most metrics here are rounded on the binary
value, as in Python and JavaScript, so that a report exactly matches the page that displays it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, signum, when

# Doubles above this magnitude have no fractional digits to round.
_EXACT_INTEGERS = 2.0**53


def whole(value: Column) -> Column:
    """Round to the nearest integer, ties to even. Return null on 32-bit overflow."""
    return rint(value).try_cast("int")


def half_even(value: Column, places: int = 2) -> Column:
    """Round the exact binary value, ties to even: 2.675 gives 2.67 and 0.125 gives 0.12.

    Scaling is the fast path for nearly all values. Values that scale to an apparent tie fall back
    to `format_number`, which is exact but slow.
    """
    scale = 10.0**places
    scaled = value * scale
    nearest = rint(scaled)
    is_unambiguous = (F.abs(scaled - nearest) < 0.5) & (F.abs(scaled) < _EXACT_INTEGERS)
    rounded = when(is_unambiguous, nearest / scale)
    if (smallest_tie := 0.5 / scale) < 0.001:
        # Java formats this value in scientific notation (e.g. 5.0E-4) and rounds it the wrong way.
        rounded_tie = signum(value) * round(smallest_tie, places)
        rounded = rounded.when(F.abs(value) == smallest_tie, rounded_tie)
    formatted = call_function("format_number", value, lit(f"0.{'0' * places}"))
    return rounded.otherwise(formatted.try_cast("double"))


def half_away(value: Column, places: int = 1) -> Column:
    """Round the exact binary value, ties away from zero: 0.25 gives 0.3 and 0.15 gives 0.1."""
    is_exact_tie = F.abs(value) * 2 ** (places + 1) % 2 == 1
    return when(is_exact_tie, F.round(value, places)).otherwise(
        half_even(value, places)
    )


def scaled_half_away(value: Column, places: int = 2) -> Column:
    """Scale in floating point, then round ties away from zero: 0.125 gives 0.13."""
    scale = 10.0**places
    return F.round(value * scale) / scale
