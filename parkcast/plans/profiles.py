"""Profile loaded tables without knowing their schemas in advance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_from_arrays, substring_index

from parkcast.operators import csv_tables, documents, profile
from parkcast.operators.profile import NamedTables
from parkcast.operators.roles import resolve_role_columns, select_role_values
from parkcast.operators.weather import MEAN_TEMPERATURE, WIND_SPEED, enrich
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs


def get_raw_tables(inputs: Inputs) -> NamedTables:
    """Return the candidate tables for profiling, keyed by namespace and name."""
    return {
        ("raw", "gamestats"): inputs.games(),
        ("raw", "gameday_weather"): enrich(inputs.weather(as_stored=True)),
    }


def publish_profiles(
    workspace: Workspace, tables: NamedTables, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite each park's profile using the highest-ranked weather table."""
    namespace, name = profile.select_best_table(tables)
    table = tables[namespace, name]
    role_values = select_role_values(table, ["site_id"])
    profile_docs = documents.profile(
        profile.summary(role_values, ["site_id"]),
        profile.daily_series(role_values, ["site_id"]),
        f"{namespace}.{name}",
        resolve_role_columns(table.columns),
        as_of,
    )
    return workspace.documents("profile").replace(profile_docs)


def profile_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Find the best weather table and publish each park's summary, cards and time series."""
    tables = get_raw_tables(Inputs(spark, data_dir))
    cards = map_from_arrays("cards.id", "cards.value")
    return publish_profiles(Workspace(spark, out_dir), tables, as_of).select(
        "site_id",
        substring_index("metadata.source_table", ".", -1).alias("source_table"),
        "summary.*",
        cards["avg_temp"].alias("avg_temp"),
        cards["avg_wind_speed"].alias("avg_wind_speed"),
        cards["precip_days"].cast("bigint").alias("precip_days"),
    )


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each park's daily temperature and wind for its earliest 120 dates."""
    weather = enrich(Inputs(spark, data_dir).weather(), [MEAN_TEMPERATURE, WIND_SPEED])
    return profile.daily_series(select_role_values(weather, ["site_id"]), ["site_id"])


def game_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for every game table column."""
    return profile.profile_columns(Inputs(spark, data_dir).games())


def table_role_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the weather columns of every CSV table, and rank the tables as weather sources."""
    return profile.rank(csv_tables.build_inventory(Inputs(spark, data_dir).csv_lines()))


def csv_table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the weather columns of every CSV table, with nulls for missing columns."""
    records = csv_tables.split_records(Inputs(spark, data_dir).csv_lines())
    return csv_tables.summarize_tables(records, csv_tables.infer_columns(records))


def csv_humidity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall and monthly humidity per CSV table, or null if it has no humidity data."""
    records = csv_tables.split_records(Inputs(spark, data_dir).csv_lines())
    return csv_tables.humidity_baselines(records, csv_tables.infer_columns(records))
