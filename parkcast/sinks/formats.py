"""File formats with round-trip-safe read and write options, and partition layouts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parkcast.functions.delimited import NULL_TOKEN

PARTITION_COLUMN = "slice"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source name and its options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


def _csv_format(null_token: str) -> FileFormat:
    return FileFormat(
        "csv",
        {
            "header": "true",
            "escape": '"',
            "nullValue": null_token,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )


PARQUET = FileFormat("parquet")
JSON = FileFormat("json", {"ignoreNullFields": "false"})
CSV_EMPTY_NULLS = _csv_format("")
CSV_NULL_TOKENS = _csv_format(NULL_TOKEN)


@dataclass(frozen=True)
class PartitionLayout:
    """A layout that partitions by the SQL expression `slice_by` and sorts each file by `order`."""

    slice_by: str
    order: tuple[str, ...]

    def arrange(self, df: DataFrame, parent_columns: Sequence[str] = ()) -> DataFrame:
        """Add `PARTITION_COLUMN`, rebalance and sort. Large partitions are split across tasks."""
        rebalanced_df = df.withColumn(PARTITION_COLUMN, expr(self.slice_by)).hint(
            "rebalance", PARTITION_COLUMN
        )
        return rebalanced_df.sortWithinPartitions(
            *parent_columns, PARTITION_COLUMN, *self.order
        )

    def slices_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values. They are date-based, so the result is bounded."""
        return [row[0] for row in df.selectExpr(self.slice_by).distinct().collect()]


BY_DAY = PartitionLayout("day", ("station_id",))
BY_MONTH = PartitionLayout("trunc(date, 'month')", ("date",))
BY_SEASON = PartitionLayout("year(date)", ("site_id", "date"))
