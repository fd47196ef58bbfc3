"""Per-key operations that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based `position`.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles few rows.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by the `order_by` columns in descending order."""
    return top_n_per_key(df, keys, [desc(name) for name in order_by], 1).drop(
        "position"
    )


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a DataFrame that was just aggregated by the join keys.

    A plain join would reuse the aggregate's partitioning, which prevents adaptive query execution
    (AQE) from splitting skewed partitions. A redundant join key forces a separate shuffle without
    changing the result. It costs nothing when `aggregated` is small enough to broadcast.
    """
    redundant_key = F.hash(col(keys[0]).cast("string"))
    left, right = (
        side.withColumn("_route", redundant_key) for side in (df, aggregated)
    )
    return left.join(right, [*keys, "_route"], how).drop("_route")


def evenly(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` at full parallelism before a step that fans out rows.

    AQE sizes tasks by their input and would coalesce a small input into a single partition.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Reverse the keys so Spark doesn't eliminate this shuffle as a duplicate of an aggregate's.
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *reversed(keys)
    )


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Return `num_copies` copies of each row."""
    return df.withColumn("_copy", explode(sequence(lit(1), num_copies))).drop("_copy")


def collect_ordered_list(
    order_by: str, item: Column, condition: Column | None = None
) -> Column:
    """Aggregate items into an array sorted by `order_by`. Use only for small, bounded groups."""
    entry = struct(order_by, item.alias("item"))
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["item"]
