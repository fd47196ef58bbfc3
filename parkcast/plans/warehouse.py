"""Load files into catalog tables that can be queried with SQL."""

import uuid
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, lit, month

from parkcast.errors import InputError
from parkcast.functions.times import month_name
from parkcast.operators import csv_dialects, csv_tables, profile
from parkcast.operators.csv_tables import CsvTable
from parkcast.operators.games import get_earliest_pairs, join_game_weather
from parkcast.operators.profile import TABLE_KEY
from parkcast.operators.weather import CONDITION_COLUMNS, PARK_DAY_KEY
from parkcast.session import (
    MAX_CONCURRENT_ACTIONS,
    checkpoint,
    run_concurrently,
    get_shared_dir,
)
from parkcast.sinks import catalog
from parkcast.sinks.formats import BY_SEASON
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs, with_declared_columns


def load_raw_tables(inputs: Inputs, workspace: Workspace) -> dict[str, DataFrame]:
    """Replace `raw.gamestats` and `raw.gameday_weather`. Neither is touched if one is missing."""
    sources = {
        name: with_declared_columns(inputs.read(name, as_stored=True), name)
        for name in ("gamestats", "gameday_weather")
    }
    for namespace in ("raw", "analytics"):
        catalog.create_namespace(workspace, namespace)
    load_actions = (
        partial(catalog.replace_table, workspace, "raw", name, df, BY_SEASON)
        for name, df in sources.items()
    )
    return dict(zip(sources, run_concurrently(workspace.spark, load_actions)))


def load_csv_tables(
    workspace: Workspace, records: DataFrame, columns: DataFrame
) -> DataFrame:
    """Replace each table in `columns` with its typed records and return per-column counts.

    Each batch appends its counts to one shared directory, so the query plan does not grow with
    the number of tables.
    """
    spark = workspace.spark
    counts_path = f"{get_shared_dir(spark)}/counts-{uuid.uuid4().hex}"

    def load_table(table: CsvTable) -> tuple[tuple[str, str], DataFrame]:
        table_key = (table.schema_name, table.table_name)
        return table_key, catalog.replace_table(
            workspace, *table_key, csv_tables.to_typed_rows(records, table)
        )

    for batch in batched(
        csv_tables.iter_table_schemas(columns), MAX_CONCURRENT_ACTIONS
    ):
        loaded_tables = dict(
            run_concurrently(spark, (partial(load_table, table) for table in batch))
        )
        profile.describe_tables(loaded_tables, csv_tables.column_counts).write.parquet(
            counts_path, mode="append"
        )
    return columns.join(
        spark.read.parquet(counts_path), [*TABLE_KEY, "index"]
    ).selectExpr(
        *TABLE_KEY,
        "index + 1 AS position",
        "column_name",
        "data_type",
        "row_count",
        "non_null_count",
    )


def stage_records(workspace: Workspace, records: DataFrame) -> DataFrame:
    """Stage records partitioned by table, so that each table load scans only its own partition.

    Lines with unbalanced quotes are quarantined.
    """
    keyed_df = records.withColumn(
        "table_key", csv_tables.table_key(*map(col, TABLE_KEY))
    )
    table = workspace.screened("csv_records")
    staged_df = table.replace(keyed_df, ["table_key"]).drop("line")
    if invalid_header := table.quarantined().filter("line_no = 1").first():
        raise InputError(
            f"The header of {invalid_header.file_name} has {invalid_header.problem}"
        )
    if staged_df.isEmpty():
        raise InputError("There are no tables")
    return staged_df


def warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load games and weather as raw tables and return each park's five earliest joined games.

    The `warehouse_load` report records each stored table's schema, row count and five sample rows.
    """
    workspace = Workspace(spark, out_dir)
    raw_tables = load_raw_tables(Inputs(spark, data_dir), workspace)
    summaries = (
        df.agg(count("*").alias("row_count")).select(
            lit(f"raw.{name}").alias("table"),
            lit(df.schema.toDDL()).alias("schema"),
            "row_count",
            profile.as_json(df.limit(5))
            .agg(collect_list("row"))
            .scalar()
            .alias("sample"),
        )
        for name, df in raw_tables.items()
    )
    workspace.report("warehouse_load").replace(reduce(DataFrame.unionByName, summaries))
    return get_earliest_pairs(raw_tables["gamestats"], raw_tables["gameday_weather"])


def game_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join games to their game-day weather to build the input for the similarity search."""
    inputs = Inputs(spark, data_dir)
    return join_game_weather(inputs.games(), inputs.weather()).select(
        "game_id",
        *PARK_DAY_KEY,
        month_name(month("date")).alias("month"),
        "total_runs",
        "total_home_runs",
        "game_time_minutes",
        *CONDITION_COLUMNS,
    )


def csv_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV files of unknown schema as typed tables and return the inferred columns."""
    workspace = Workspace(spark, out_dir)
    lines = Inputs(spark, data_dir).csv_lines()
    records = stage_records(workspace, csv_tables.split_records(lines))
    return load_csv_tables(workspace, records, csv_tables.infer_columns(records))


def csv_time_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed date and timestamp in the CSV tables alongside its raw string."""
    records = csv_tables.split_records(Inputs(spark, data_dir).csv_lines())
    return csv_tables.parse_time_values(records, csv_tables.infer_columns(records))


def csv_dialect_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV files, detecting the delimiter, quote character and date order from their content.

    Files of the same table may differ in all three. The result has one row per file and column,
    with the detected settings and the stored column's type and counts. Unparseable values in a
    date column are stored as null and quarantined in `csv_values`.
    """
    workspace = Workspace(spark, out_dir)
    lines = Inputs(spark, data_dir).csv_lines()
    dialects = checkpoint(csv_dialects.detect_dialects(lines))
    records = stage_records(workspace, csv_dialects.split_records(lines, dialects))
    inferred_columns = csv_tables.infer_columns(records)
    date_orders = checkpoint(csv_dialects.detect_date_orders(records, inferred_columns))
    columns = csv_dialects.with_time_types(inferred_columns, date_orders)
    records = csv_dialects.normalize_dates(records, date_orders)
    workspace.screened("csv_values").replace(
        csv_dialects.find_unparseable_times(records, columns)
    )
    column_stats = load_csv_tables(workspace, records, columns)
    return (
        date_orders.withColumn("position", col("index") + 1)
        .join(column_stats, [*TABLE_KEY, "position"])
        .select(
            *TABLE_KEY,
            "file_name",
            "delimiter",
            "quote",
            "position",
            "column_name",
            "data_type",
            "date_order",
            "ambiguous",
            "value_count",
            "dates_read",
            col("non_null_count").alias("stored_values"),
        )
    )
