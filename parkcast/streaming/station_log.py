"""A persistent station event log for reading the days surrounding a micro-batch."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode

from parkcast.operators.groups import join_aggregated
from parkcast.sinks.formats import BY_DAY
from parkcast.sinks.tables import KeyedTable, StoredTable

STATION_DAY_KEY = ["station_id", "day"]


class LoggedBatch:
    """Appends a batch to a log partitioned `BY_DAY`, deriving each event's UTC `day` from `time`."""

    def __init__(self, log: StoredTable, events: DataFrame, time: str):
        self.rows = log.append(events.withColumn("day", col(time).cast("date")))
        self.is_first = len(log.versions()) == 1
        self._log = log

    def history(self, before: int = 0, after: int = 0) -> DataFrame:
        """Return logged events for the batch's station days, extended by `before`/`after` days."""
        return (
            self.rows if self.is_first else self.stored_near(self._log, before, after)
        )

    def stored_near(
        self, table: StoredTable | KeyedTable, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Apply `near` to a table partitioned by day, pruning partitions for all other days."""
        offsets = range(-before, after + 1)
        days = {day + timedelta(offset) for day in self._days for offset in offsets}
        return self.near(table.read(slices=days), before, after)

    def near(self, df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Filter to the batch's `STATION_DAY_KEY` values, extended by `before`/`after` days."""
        if self.is_first:
            return df
        window_days = array(
            *(date_add("day", offset) for offset in range(-before, after + 1))
        )
        affected_keys = self.rows.select(
            "station_id", explode(window_days).alias("day")
        ).distinct()
        return join_aggregated(df, affected_keys, STATION_DAY_KEY, "left_semi")

    @cached_property
    def _days(self) -> list:
        return BY_DAY.slices_of(self.rows)
