"""Mean aggregates that are deterministic regardless of partitioning.

Summation order affects the last bit of a floating-point sum, which is enough to change how a mean
rounds at a tie. These aggregates compute an exact sum and divide once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, rint, try_divide, try_sum, when


def mean_of_tenths(value: Column) -> Column:
    """Average values with one decimal place by summing them as scaled integers."""
    return try_divide(F.sum(rint(value * 10)) / 10, count(value))


def exact_mean(value: Column) -> Column:
    """Average numbers or numeric strings, summing as decimals if they fit and doubles otherwise."""
    decimal = value.try_cast("decimal(38, 18)")
    exact_sum = when(count(decimal) == count(value), try_sum(decimal).cast("double"))
    return try_divide(
        coalesce(exact_sum, F.sum(value.try_cast("double"))), count(value)
    )
