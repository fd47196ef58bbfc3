"""Register stored tables in the Spark catalog so they can be queried with SQL."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from parkcast.errors import InputError
from parkcast.operators.columns import clean_name
from parkcast.sinks.formats import PartitionLayout
from parkcast.sinks.tables import ROWS
from parkcast.sinks.workspace import Workspace


def to_safe_identifier(name: str) -> str:
    """Sanitize a name for the catalog and paths, adding a hash if changed to avoid collisions."""
    sanitized = clean_name(name)
    return (
        name
        if sanitized == name
        else f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )


def create_namespace(workspace: Workspace, namespace: str) -> None:
    """Create the namespace if it does not exist."""
    name = to_safe_identifier(namespace)
    location = (workspace.root / "tables" / name).path
    workspace.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {{at}}", at=location
    )


def replace_table(
    workspace: Workspace,
    namespace: str,
    name: str,
    rows: DataFrame,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Write `rows`, point the external table `namespace.name` at them and return the table.

    The location is updated atomically. The table is dropped and recreated only on a schema change.
    """
    spark = workspace.spark
    create_namespace(workspace, namespace)
    namespace = to_safe_identifier(namespace)
    name = to_safe_identifier(name)
    qualified_name = f"`{namespace}`.`{name}`"
    table_exists = spark.catalog.tableExists(qualified_name)
    if table_exists and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
        raise InputError(
            f"{qualified_name} isn't an external table, so replacing it would destroy it"
        )
    table = workspace.table(f"{namespace}/{name}", layout)
    schema = table.replace(rows).schema
    location = (table.versions()[0].folder / ROWS).address()
    if table_exists and spark.table(qualified_name).dtypes == rows.dtypes:
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {{at}}", at=location)
        return spark.table(qualified_name)
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    return spark.catalog.createTable(
        qualified_name, location, "parquet", schema, recursiveFileLookup="true"
    )


def load_namespace_tables(
    spark: SparkSession, namespaces: Iterable[str]
) -> dict[tuple[str, str], DataFrame]:
    """Return the tables and permanent views in `namespaces`, keyed by namespace and name."""
    return {
        (namespace, table.name): spark.table(f"`{namespace}`.`{table.name}`")
        for namespace in namespaces
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
    }
