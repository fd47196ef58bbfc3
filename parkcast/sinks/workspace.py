"""A job's output directory: tables, JSON documents, reports and run completion markers."""

import hashlib
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from parkcast.files import Folder
from parkcast.session import get_shared_dir
from parkcast.sinks.formats import JSON, PARQUET, FileFormat, PartitionLayout
from parkcast.sinks.tables import KeyedTable, QuarantiningTable, StoredTable

log = logging.getLogger("parkcast")


class Workspace:
    """Job outputs under `out_dir`, which defaults to a new subdirectory of the shared directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None, tag: str = ""):
        self.spark = spark
        self.root = Folder(
            spark, out_dir or f"{get_shared_dir(spark)}/parkcast-{uuid.uuid4().hex}"
        )
        self.tag = tag

    def table(self, name: str, layout: PartitionLayout | None = None) -> StoredTable:
        """Return a Parquet table."""
        return StoredTable(self.root / "tables" / name, PARQUET, self.tag, layout)

    def screened(
        self, name: str, layout: PartitionLayout | None = None
    ) -> QuarantiningTable:
        """Return a Parquet table that quarantines invalid rows."""
        return QuarantiningTable(
            self.root / "screened" / name, PARQUET, self.tag, layout
        )

    def keyed(
        self, name: str, *keys: str, layout: PartitionLayout | None = None
    ) -> KeyedTable:
        """Return a Parquet table that supports upserts."""
        return KeyedTable(self.table(name, layout), keys)

    def documents(self, name: str) -> StoredTable:
        """Return a JSON Lines table that preserves null fields and writes dates in ISO format."""
        return StoredTable(self.root / "documents" / name, JSON, self.tag)

    def report(self, name: str) -> StoredTable:
        """Return a JSON table for a run's operational metrics."""
        return StoredTable(self.root / "reports" / name, JSON, self.tag)

    def export(self, name: str, df: DataFrame, file_format: FileFormat) -> DataFrame:
        """Export `df` for downstream tools, report the row count and return the written rows."""
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        exported_df = StoredTable(self.root / "exports" / name, file_format).replace(
            observed_df
        )
        row_count = observation.get["rows"]
        log.info("Wrote %d rows of %s", row_count, name)
        row_count_col = lit(row_count).cast("bigint").alias("rows_written")
        self.report(name).replace(self.spark.range(0, 1, 1, 1).select(row_count_col))
        return exported_df

    def tagged(self, tag: str) -> "Workspace":
        """Return a view of this workspace that uses `tag` as each table's idempotency key."""
        return Workspace(self.spark, self.root.path, tag)

    @contextmanager
    def resumable(self, job: str, *run_params) -> Iterator["Workspace"]:
        """Yield a workspace for a resumable multi-stage job.

        If the last run of `job` was interrupted and had the same `run_params`, such as its
        arguments and input fingerprint, this run resumes it: stages whose tables were committed
        are read instead of recomputed. Otherwise the run starts from scratch.
        """
        runs_dir = self.root / "runs" / job
        last_completed_run = next(
            (int(name) for name in runs_dir.names_descending() if name.isdigit()), 0
        )
        digest = hashlib.sha256(repr(run_params).encode()).hexdigest()[:16]
        yield self.tagged(f"{job}-{last_completed_run + 1}-{digest}")
        runs_dir.create_text(f"{last_completed_run + 1:09d}", "finished\n")
