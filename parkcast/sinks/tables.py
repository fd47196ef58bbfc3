"""Versioned tables with atomic commits, so an interrupted job cannot corrupt its output.

Spark's overwrite mode deletes the old files before it writes the new ones. Here each write goes
to a new version directory, which becomes visible only once its commit file exists. Readers see
the old rows or the new ones, never a mix, and nothing is ever deleted. Each table supports only
a single writer.

A table with a `PartitionLayout` stores each time partition (slice) in its own directory, so a job
can read or overwrite only the days or seasons that it needs.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nvl2
from pyspark.sql.types import StructType

from parkcast.errors import InputError
from parkcast.files import Folder
from parkcast.operators.groups import latest_per_key
from parkcast.session import run_concurrently
from parkcast.sinks.formats import (
    PARQUET,
    PARTITION_COLUMN,
    FileFormat,
    PartitionLayout,
)

COMMIT_FILE = "_COMMITTED"
ROWS = "rows"
# Tiered compaction: appends are merged in groups of this size, then those groups, and so on. A
# table that a stream appends to every minute stays at a few dozen active directories, and each
# row is rewritten only a few times.
MERGE_RUN = 16

type Writer = Callable[[Folder], Mapping[str, StructType]]


@dataclass(frozen=True)
class TableVersion:
    """A version directory named `<number>.<span>.<tag>.<attempt>`.

    `number` is the write's sequence number and `span` is the number of writes it contains.
    """

    folder: Folder
    number: int
    span: int
    tag: str

    @classmethod
    def at(cls, folder: Folder) -> Self:
        """Parse a version from its directory name."""
        number, span, *tag_parts, _ = folder.name.split(".")
        return cls(folder, int(number), int(span), ".".join(tag_parts))

    def schemas(self) -> dict[str, StructType]:
        """Return the schema of each part (a named dataset within the version)."""
        return {
            part: StructType.fromJson(schema_json)
            for part, schema_json in self._record["schemas"].items()
        }

    def builds_on(self) -> list[str]:
        """Return the directory names of this version's base versions, newest first."""
        return self._record["builds_on"]

    def slices(self, part: str) -> set[str] | None:
        """Return the partition values of `part`, or None if it was written without a layout."""
        partitions = self._record.get("slices", {}).get(part)
        return None if partitions is None else set(partitions)

    def hidden_slices(self, part: str) -> set[str]:
        """Return the partitions in which this version supersedes earlier versions."""
        return self.slices(part) if self._record.get("hides") else set()

    @cached_property
    def _record(self) -> dict:
        return json.loads(self.folder.read_text(COMMIT_FILE))


class StoredTable:
    """A versioned table with atomic overwrites and appends.

    A write whose `tag` matches the latest version is already committed and is skipped. This makes
    job restarts and micro-batch replays idempotent.
    """

    def __init__(
        self,
        folder: Folder,
        file_format: FileFormat = PARQUET,
        tag: str = "",
        layout: PartitionLayout | None = None,
    ):
        self.folder = folder
        self.file_format = file_format
        self.tag = tag
        self.layout = layout

    def versions(self) -> list[TableVersion]:
        """Return the versions in the table's current snapshot, newest first."""
        for name in self.folder.names_descending():
            if name[0].isdigit() and (self.folder / name).has(COMMIT_FILE):
                latest = TableVersion.at(self.folder / name)
                return [
                    latest,
                    *(
                        TableVersion.at(self.folder / base)
                        for base in latest.builds_on()
                    ),
                ]
        return []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions())

    def is_done(self) -> bool:
        """Return whether the latest committed version has this table's tag."""
        return any(map(self._is_own, self.versions()[:1]))

    def read(
        self, part: str | None = None, slices: Iterable | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to a named part or specific partitions."""
        versions = self.versions()
        return (
            self._read(versions, part, slices) if part else self._rows(versions, slices)
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._rows(
            [self._add_version(self._writer(df, partition_by), replaces=True)]
        )

    def replace_together(self, parts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several named parts in one commit, so that readers see all or none of them."""
        version = self._add_version(self._parts_writer(parts), replaces=True)
        return {name: self._read([version], name) for name in parts}

    def replace_slices(self, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in `df` and return the written rows."""
        active_versions = self.versions()
        if self.is_done():
            return self._rows(active_versions[:1])
        base_versions, seen_partitions = [], set()
        for version in active_versions:
            if (partitions := version.slices(ROWS)) is None:
                raise InputError(f"{self.folder.path} was stored without a layout")
            if partitions - seen_partitions:
                base_versions.append(version)
            seen_partitions |= partitions
        number = active_versions[0].number + 1 if active_versions else 1
        tag = self.tag or "untagged"
        return self._rows(
            [self._commit(number, 1, tag, self._writer(df), base_versions, hides=True)]
        )

    def append(
        self, df: DataFrame, compact: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Append `df` and return the written rows.

        `compact` is applied to existing rows during compaction.
        """
        self._merge_full_runs(compact)
        return self._rows([self._add_version(self._writer(df), replaces=False)])

    def _add_version(self, write: Writer, replaces: bool) -> TableVersion:
        active_versions = self.versions()
        if active_versions and self._is_own(active_versions[0]):
            return active_versions[0]
        number = active_versions[0].number + 1 if active_versions else 1
        return self._commit(
            number,
            1,
            self.tag or "untagged",
            write,
            [] if replaces else active_versions,
        )

    def _merge_full_runs(self, compact: Callable[[DataFrame], DataFrame]) -> None:
        while len(active_versions := self.versions()) >= MERGE_RUN:
            candidates, base_versions = (
                active_versions[:MERGE_RUN],
                active_versions[MERGE_RUN:],
            )
            if candidates[0].span != candidates[-1].span or self._is_own(candidates[0]):
                return
            parts = {
                part: compact(self._read(candidates, part))
                for part in candidates[0].schemas()
            }
            span = candidates[0].span * MERGE_RUN
            self._commit(
                candidates[0].number,
                span,
                candidates[0].tag,
                self._parts_writer(parts),
                base_versions,
            )

    def _is_own(self, version: TableVersion) -> bool:
        return bool(self.tag) and version.tag == self.tag

    def _commit(
        self,
        number: int,
        span: int,
        tag: str,
        write: Writer,
        base_versions: Sequence[TableVersion],
        hides=False,
    ) -> TableVersion:
        """Call `write` on a new version directory, then commit its metadata and base versions."""
        folder = self.folder / f"{number:09d}.{span:09d}.{tag}.{uuid.uuid4().hex[:8]}"
        metadata = {
            "schemas": {
                part: schema.jsonValue() for part, schema in write(folder).items()
            },
            "builds_on": [base.folder.name for base in base_versions],
        }
        if self.layout:
            partitions = {
                part: _list_partitions(folder / part) for part in metadata["schemas"]
            }
            metadata |= {"slices": partitions, "hides": hides}
        folder.create_text(COMMIT_FILE, json.dumps(metadata))
        return TableVersion.at(folder)

    def _writer(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Writer:
        def write(folder: Folder) -> dict[str, StructType]:
            self._save(df, folder / ROWS, partition_by)
            return {ROWS: df.schema}

        return write

    def _parts_writer(self, parts: Mapping[str, DataFrame]) -> Writer:
        def write(folder: Folder) -> dict[str, StructType]:
            save_actions = (
                partial(self._save, df, folder / name) for name, df in parts.items()
            )
            run_concurrently(folder.spark, save_actions)
            return {name: df.schema for name, df in parts.items()}

        return write

    def _save(
        self, df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
    ) -> None:
        if self.layout:
            df = self.layout.arrange(df, partition_by)
            partition_by = [*partition_by, PARTITION_COLUMN]
        writer = df.write.format(self.file_format.name).options(
            **self.file_format.options
        )
        writer.partitionBy(*partition_by).save(folder.path)

    def _rows(
        self, versions: Sequence[TableVersion], slices: Iterable | None = None
    ) -> DataFrame:
        return self._read(versions, ROWS, slices)

    def _read(
        self,
        versions: Sequence[TableVersion],
        part: str,
        slices: Iterable | None = None,
    ) -> DataFrame:
        if not versions:
            raise InputError(f"Nothing has been stored in {self.folder.path}")
        schema = versions[0].schemas()[part]
        paths = _paths(
            versions, part, None if slices is None else set(map(str, slices))
        )
        if not paths:
            return self.folder.spark.createDataFrame([], schema).limit(0)
        reader = self.folder.spark.read.format(self.file_format.name).schema(schema)
        return reader.options(**self.file_format.options).load(paths)


def _list_partitions(folder: Folder) -> list[str]:
    split_names = (name.partition("=") for name in folder.names_descending())
    return [value for key, _, value in split_names if key == PARTITION_COLUMN]


def _paths(
    versions: Sequence[TableVersion], part: str, wanted: set[str] | None
) -> list[str]:
    """Return the current data paths of `part`, optionally pruned to the `wanted` partitions."""
    paths, superseded = [], set()
    for version in versions:
        folder, partitions = version.folder / part, version.slices(part)
        if partitions is not None:
            visible = (
                partitions if wanted is None else partitions & wanted
            ) - superseded
            paths += [
                (folder / f"{PARTITION_COLUMN}={value}").path
                for value in sorted(visible)
            ]
            superseded |= version.hidden_slices(part)
        elif version.folder.has(part):
            paths.append(folder.path)
    return paths


class QuarantiningTable(StoredTable):
    """A table that quarantines rows with a non-null `problem` in the same write pass."""

    ACCEPTED, QUARANTINED = "screening=accepted", "screening=quarantined"

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows, including their `problem` column."""
        return self.read(self.QUARANTINED)

    def screen(self, df: DataFrame, strict: bool) -> DataFrame:
        """Overwrite like `replace`. If `strict`, any `problem` fails the job before the commit."""

        def write(folder: Folder) -> Mapping[str, StructType]:
            schemas = self._writer(df)(folder)
            if strict and folder.has(self.QUARANTINED):
                path = (folder / self.QUARANTINED).path
                problem = (
                    folder.spark.read.parquet(path).select("problem").first().problem
                )
                raise InputError(f"{problem}; see the rows in {path}")
            return schemas

        return self._rows([self._add_version(write, replaces=True)])

    def _writer(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Writer:
        def write(folder: Folder) -> dict[str, StructType]:
            status = nvl2("problem", lit("quarantined"), lit("accepted"))
            self._save(
                df.withColumn("screening", status), folder, ["screening", *partition_by]
            )
            return {self.ACCEPTED: df.schema, self.QUARANTINED: df.schema}

        return write

    def _rows(
        self, versions: Sequence[TableVersion], slices: Iterable | None = None
    ) -> DataFrame:
        return self._read(versions, self.ACCEPTED, slices).drop("problem")


class KeyedTable:
    """A merge-on-read table: upserts append changed rows and reads keep the latest row per key."""

    def __init__(self, changes: StoredTable, keys: Sequence[str]):
        self.changes = changes
        self.keys = list(keys)

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self.changes.exists()

    def read(self, slices: Iterable | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to specific partitions.

        A row's key must determine its partition.
        """
        df = self.changes.read(slices=slices)
        if len(self.changes.versions()) > 1:
            df = self._newest(df)
        return df.filter("NOT _withdrawn").drop("_change", "_withdrawn")

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert `df` and write tombstones for keys in `replacing` that are missing from `df`."""
        changes = df.withColumn("_withdrawn", lit(False))
        if replacing is not None:
            tombstones = replacing.select(*self.keys, lit(True).alias("_withdrawn"))
            tombstones = tombstones.join(df, self.keys, "left_anti")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        last_version_number = max(
            (version.number for version in self.changes.versions()), default=0
        )
        self.changes.append(
            changes.withColumn("_change", lit(last_version_number + 1)), self._newest
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.keys, ["_change"])
