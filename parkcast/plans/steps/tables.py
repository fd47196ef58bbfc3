"""Pipeline steps for loading, validating, profiling and exporting tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parkcast.operators import baselines, csv_tables, documents, profile
from parkcast.operators.baselines import ALL_MONTHS
from parkcast.operators.profile import TABLE_KEY
from parkcast.operators.roles import select_role_values
from parkcast.plans.profiles import get_raw_tables
from parkcast.plans.warehouse import stage_records
from parkcast.session import checkpoint
from parkcast.sinks import catalog
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs


def csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the schema of each CSV table and return every row as a JSON string."""
    lines = Inputs(spark, data_dir).csv_lines()
    records = stage_records(Workspace(spark, out_dir), csv_tables.split_records(lines))
    return csv_tables.to_json_rows(records, csv_tables.infer_columns(records))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV field with its normalized column name and inferred type."""
    records = _load_csv_records(spark, data_dir)
    return csv_tables.extract_field_values(records, csv_tables.infer_columns(records))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the values in the CSV tables' date columns."""
    records = _load_csv_records(spark, data_dir)
    return csv_tables.parse_time_values(
        records, csv_tables.infer_columns(records), ["date"]
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the values in the CSV tables' timestamp columns."""
    records = _load_csv_records(spark, data_dir)
    return csv_tables.parse_time_values(
        records, csv_tables.infer_columns(records), ["timestamp"]
    )


def table_materialize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the catalog tables `analytics.games_overall` and `analytics.games_monthly`."""
    workspace = Workspace(spark, out_dir)
    baselines_df = checkpoint(baselines.game_baselines(Inputs(spark, data_dir).games()))
    is_overall = col("month_number") == ALL_MONTHS
    overall_df, monthly_df = (
        catalog.replace_table(
            workspace, "analytics", name, baselines_df.filter(condition)
        )
        for name, condition in (
            ("games_overall", is_overall),
            ("games_monthly", ~is_overall),
        )
    )
    return overall_df.unionByName(monthly_df)


def json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the weather baselines as JSON documents and read back the monthly baselines."""
    baselines_df = baselines.weather_baselines(Inputs(spark, data_dir).weather())
    sink = Workspace(spark, out_dir).documents("weather_baseline")
    return documents.extract_monthly_baselines(
        sink.replace(documents.weather_baseline(baselines_df))
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each raw table."""
    return profile.build_inventory(get_raw_tables(Inputs(spark, data_dir))).select(
        *TABLE_KEY, "row_count"
    )


def table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five sample rows from each raw table as JSON strings."""
    tables = get_raw_tables(Inputs(spark, data_dir))
    return profile.describe_tables(tables, lambda df: profile.as_json(df.limit(5)))


def profile_tables(
    spark: SparkSession, data_dir: str, namespaces: Sequence[str] = ()
) -> DataFrame:
    """Detect the weather columns in each raw table and rank the tables as weather sources.

    If `namespaces` is provided, rank the catalog tables in those namespaces instead.
    """
    if namespaces:
        return profile.rank(
            profile.build_inventory(catalog.load_namespace_tables(spark, namespaces))
        )
    return profile.rank(
        profile.build_inventory(get_raw_tables(Inputs(spark, data_dir)))
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's row count and date range."""
    return _summarise_raw_tables(spark, data_dir).select(
        *TABLE_KEY, "record_count", "date_min", "date_max"
    )


def metric_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's mean temperature and wind speed; null if the column is missing."""
    return _summarise_raw_tables(spark, data_dir).select(
        *TABLE_KEY, "avg_temp", "avg_wind_speed"
    )


def precipitation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's rows with precipitation; null if the column is missing."""
    return _summarise_raw_tables(spark, data_dir).select(*TABLE_KEY, "precip_days")


def _load_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_tables.split_records(Inputs(spark, data_dir).csv_lines())


def _summarise_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = get_raw_tables(Inputs(spark, data_dir))
    return profile.describe_tables(
        tables, lambda df: profile.summary(select_role_values(df))
    )
