"""Join timestamps to preceding or following events without a range join.

Event timestamps have whole-second precision. Both operators first aggregate events and probes to
one row per key and second, then apply window functions over fixed-length time blocks. Even for a
skewed key, a window partition holds at most one row for each second of a block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    struct,
    when,
)

from parkcast.functions.times import DAY, to_epoch_seconds
from parkcast.operators.groups import join_aggregated
from parkcast.session import checkpoint


def find_asof_events(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time_col: str,
    event_time_col: str,
    event_filter: Column | None = None,
) -> DataFrame:
    """Find each key's latest event at or before each probed second, for an as-of join.

    Ties within a second go to the greatest event, comparing its other columns from left to right.
    If that event fails `event_filter`, a predicate on the `event` struct, the whole second is
    skipped. Pass the result to `join_asof_events` to complete the join.
    """
    payload_cols = [
        name for name in events.columns if name not in (key, event_time_col)
    ]
    probes = probes.withColumn("_second", to_epoch_seconds(col(probe_time_col)))
    timeline = _build_timeline(
        probes, events, key, event_time_col, struct(event_time_col, *payload_cols), DAY
    )
    if event_filter is not None:
        timeline = timeline.withColumn("event", when(event_filter, col("event")))

    # Checkpoint only the probed seconds and each day's last row, so events are read once.
    day_window = Window.partitionBy(key, "block").orderBy("_second")
    window_cols = {
        "event": last("event", ignorenulls=True).over(day_window),
        "closes_day": lead("_second").over(day_window).isNull(),
    }
    filled = checkpoint(
        timeline.withColumns(window_cols).filter("probed OR closes_day")
    )

    # Forward-fill from earlier days for probes that precede their day's first event.
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_event = (
        last("event", ignorenulls=True).over(prior_days_window).alias("carried")
    )
    prior_event_by_day = filled.filter("closes_day").select(key, "block", prior_event)
    return (
        filled.filter("probed")
        .join(prior_event_by_day, [key, "block"])
        .withColumn("event", coalesce("event", "carried"))
        .select(key, "_second", "event.*")
    )


def join_asof_events(
    probes: DataFrame, asof_events: DataFrame, key: str, probe_time_col: str
) -> DataFrame:
    """Left-join probes to the output of `find_asof_events`; probes without an event get nulls."""
    probes = probes.withColumn("_second", to_epoch_seconds(col(probe_time_col)))
    return join_aggregated(probes, asof_events, [key, "_second"], "left").drop(
        "_second"
    )


def with_lookahead_peak(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time_col: str,
    event_time_col: str,
    value_col: str,
    window_seconds: int,
) -> DataFrame:
    """Add the maximum value (`peak`) and latest event time (`last_at`) in each probe's window.

    The window covers `window_seconds` starting at the probe. Blocks have the same length, so a
    window is a suffix of one block plus a prefix of the next, and one running maximum in each
    direction covers all probes.
    """
    next_whole_second = col(probe_time_col) + expr("INTERVAL 999999 MICROSECONDS")
    probes = probes.withColumn("_second", to_epoch_seconds(next_whole_second))
    window_bounds = explode(array("_second", col("_second") + window_seconds)).alias(
        "_second"
    )
    event = struct(col(value_col).alias("peak"), col(event_time_col).alias("last_at"))
    timeline = _build_timeline(
        probes.select(key, window_bounds),
        events,
        key,
        event_time_col,
        event,
        window_seconds,
    )

    def running_max(window_start: Column, order: Column, frame_end: int) -> Column:
        block_window = Window.partitionBy(key, "block").orderBy(order)
        frame = block_window.rowsBetween(Window.unboundedPreceding, frame_end)
        max_cols = (
            F.max(f"event.{name}").over(frame).alias(name)
            for name in ("peak", "last_at")
        )
        return struct(window_start.alias("_second"), *max_cols)

    suffix_max = running_max(col("_second"), desc("_second"), Window.currentRow)
    prefix_max = running_max(col("_second") - window_seconds, asc("_second"), -1)
    peaks = (
        timeline.withColumn("parts", array(suffix_max, prefix_max))
        .filter("probed")
        .select(key, inline("parts"))
        .groupBy(key, "_second")
        .agg(F.max("peak").alias("peak"), F.max("last_at").alias("last_at"))
    )
    return join_aggregated(probes, peaks, [key, "_second"], "left").drop("_second")


def _build_timeline(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    event_time_col: str,
    event: Column,
    block_seconds: int,
) -> DataFrame:
    """Return one row per key and second, with its greatest `event`, `probed` flag and `block`."""
    event_rows = events.select(
        key,
        to_epoch_seconds(col(event_time_col)).alias("_second"),
        lit(False).alias("probed"),
        event.alias("event"),
    )
    probe_rows = probes.select(key, "_second", lit(True).alias("probed"))
    return (
        event_rows.unionByName(probe_rows, allowMissingColumns=True)
        .filter(isnotnull(key))
        .groupBy(key, "_second")
        .agg(F.max("event").alias("event"), F.max("probed").alias("probed"))
        .withColumn("block", floor(col("_second") / block_seconds))
    )
