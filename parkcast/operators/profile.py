"""Profile arbitrary tables and rank them as candidate weather sources.

`role_values` is the output of `roles.select_role_values`.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    hll_sketch_estimate,
    least,
    lit,
    nullifzero,
    posexplode_outer,
    row_number,
    size,
    struct,
    to_json,
)

from parkcast.errors import InputError
from parkcast.functions.means import exact_mean
from parkcast.functions.rounding import half_even
from parkcast.operators.groups import top_n_per_key
from parkcast.operators.roles import ROLE_NAMES, resolve_role_columns

TABLE_KEY = ["schema_name", "table_name"]
ROLE_COLUMNS = [f"{role}_column" for role in ROLE_NAMES]
PREFERRED_NAMESPACES = ["raw", "analytics", "main"]
POINTS_PER_ROLE = 10
SERIES = {"temperature": "temperature_over_time", "wind": "wind_speed_over_time"}
SERIES_LENGTH = 120
# An HLL sketch with 2**14 buckets estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14

type NamedTables = Mapping[tuple[str, str], DataFrame]


def describe_tables(
    tables: NamedTables, describe_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `describe_fn` to each table, prepend the `TABLE_KEY` columns and union the results."""
    if not tables:
        raise InputError("There are no tables")
    descriptions = (
        describe_fn(df).select(
            *(lit(part).alias(key) for key, part in zip(TABLE_KEY, name)), "*"
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, descriptions)


def build_inventory(tables: NamedTables) -> DataFrame:
    """Return each table's `row_count` and the column resolved for each role."""

    def describe_table(df: DataFrame) -> DataFrame:
        resolved = zip(ROLE_COLUMNS, resolve_role_columns(df.columns).values())
        role_exprs = (
            lit(column).cast("string").alias(role) for role, column in resolved
        )
        return df.agg(count("*").alias("row_count"), *role_exprs)

    return describe_tables(tables, describe_table)


def rank(inventory: DataFrame) -> DataFrame:
    """Add `score` and `position` to an inventory. One resolved role outweighs any row count.

    The window is unpartitioned, which is safe because there is only one row per table.
    """
    role_count = size(array_compact(array(*ROLE_COLUMNS)))
    score = role_count * POINTS_PER_ROLE + least("row_count", lit(POINTS_PER_ROLE - 1))
    priority = nullifzero(array_position(lit(PREFERRED_NAMESPACES), col("schema_name")))
    rank_window = Window.orderBy(
        desc("score"), priority.asc_nulls_last(), "table_name", "schema_name"
    )
    scored = inventory.withColumn("score", score.cast("int"))
    return scored.withColumn("position", row_number().over(rank_window))


def select_best_table(tables: NamedTables) -> tuple[str, str]:
    """Return the namespace and name of the top-ranked table."""
    return tuple(
        rank(build_inventory(tables)).filter("position = 1").select(TABLE_KEY).first()
    )


def summary(role_values: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute row count, date range, mean temperature and wind, and precipitation row count."""
    precip_count = lit(None).cast("bigint")
    if "precipitation" in role_values.columns:
        precip_count = count_if(col("precipitation").cast("double") > 0)
    return role_values.groupBy(*keys).agg(
        count("*").alias("record_count"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        half_even(exact_mean(col("temperature"))).alias("avg_temp"),
        half_even(exact_mean(col("wind"))).alias("avg_wind_speed"),
        precip_count.alias("precip_days"),
    )


def daily_series(
    role_values: DataFrame, keys: Sequence[str] = (), max_points: int = SERIES_LENGTH
) -> DataFrame:
    """Return the daily mean `value` of each of the `SERIES` for its earliest `max_points` dates."""
    means = [
        half_even(exact_mean(col(role))).alias(name) for role, name in SERIES.items()
    ]
    points = (
        role_values.groupBy(*keys, "date")
        .agg(*means)
        .unpivot([*keys, "date"], list(SERIES.values()), "series", "value")
        .dropna(subset=["date", "value"])
    )
    earliest_points = top_n_per_key(points, [*keys, "series"], ["date"], max_points)
    return earliest_points.select(*keys, "series", "date", "position", "value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null counts and an approximate distinct count per column in a single pass."""
    stat_exprs = (
        expr(
            f"struct(count(*) - count(`{name}`) AS null_count, count(`{name}`) AS non_null_count, "
            f"hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {_SKETCH_BITS}) AS sketch)"
        )
        for name in df.columns
    )
    return (
        df.agg(array(*stat_exprs).alias("columns"))
        .select(posexplode_outer("columns").alias("index", "column"))
        .select(
            get(lit(df.columns), "index").alias("column_name"),
            (col("index") + 1).alias("position"),
            "column.null_count",
            "column.non_null_count",
            hll_sketch_estimate("column.sketch").alias("distinct_estimate"),
        )
    )


def as_json(df: DataFrame) -> DataFrame:
    """Serialise each row to JSON in `row`, so tables with different schemas can be unioned."""
    return df.select(to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row"))
