"""Upsert new and corrected records into stored data, labelling each row with its `action`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from parkcast.operators.games import GAME_KEY
from parkcast.operators.weather import PARK_DAY_KEY, weather_days
from parkcast.schemas import GAME_LOG_FIELDS, WEATHER_MEASURES

LOG_ORDER = ["file_name", "line_no"]
_ID_BUCKETS = 4096


def find_duplicate_game_keys(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each `GAME_KEY` with multiple records, its highest stored id and its last log line."""
    all_keys = stored.select(*GAME_KEY, "game_id").unionByName(
        incoming.select(*GAME_KEY, struct(*LOG_ORDER).alias("line")),
        allowMissingColumns=True,
    )
    return (
        all_keys.groupBy(GAME_KEY)
        .agg(
            count_if(isnull("line")).alias("stored_records"),
            count("line").alias("logged_records"),
            F.max("game_id").alias("last_id"),
            F.max("line").alias("last_line"),
        )
        .filter("stored_records + logged_records > 1")
    )


def merge_games(
    stored: DataFrame, incoming: DataFrame, duplicate_keys: DataFrame, last_id: int
) -> DataFrame:
    """Upsert games, keeping each key's last incoming record in full, or else its last stored one.

    `find_duplicate_game_keys` has resolved duplicates on the keys alone, so the wide records only
    need filtering. Updated games keep their stored `game_id`; inserted ones get ids above `last_id`.
    """
    is_unique = isnull("stored_records")
    is_last_stored = isnull("last_line") & (col("game_id") == col("last_id"))
    retained = stored.join(duplicate_keys, GAME_KEY, "left").filter(
        is_unique | is_last_stored
    )
    is_last_incoming = struct(*LOG_ORDER) == col("last_line")
    upserts = incoming.join(duplicate_keys, GAME_KEY, "left").filter(
        is_unique | is_last_incoming
    )
    new_keys = incoming.select(GAME_KEY).subtract(
        duplicate_keys.filter("stored_records > 0").select(GAME_KEY)
    )
    upserts = upserts.join(_assign_ids(new_keys, last_id), GAME_KEY, "left")
    action = when(col("stored_records") > 0, "updated").otherwise("inserted")
    return retained.select(
        "game_id", "site_id", *GAME_LOG_FIELDS, lit("kept").alias("action")
    ).union(
        upserts.select(
            coalesce("last_id", "new_id"), "site_id", *GAME_LOG_FIELDS, action
        )
    )


def _assign_ids(game_keys: DataFrame, last_id: int) -> DataFrame:
    """Assign a unique, deterministic `new_id` above `last_id` to each distinct game key.

    Keys are numbered within hash buckets whose ids interleave, avoiding a single-partition window.
    """
    bucket = pmod(xxhash64(*GAME_KEY), lit(_ID_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(GAME_KEY)).cast("bigint")
        - 1
    )
    return game_keys.withColumn(
        "new_id", last_id + 1 + row_index * _ID_BUCKETS + bucket
    )


def merge_weather(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert weather by park and day. Only non-null incoming measures overwrite stored values."""
    measures = struct(*WEATHER_MEASURES)
    old = weather_days(stored).select(*PARK_DAY_KEY, measures.alias("old"))
    new = incoming.select(*PARK_DAY_KEY, measures.alias("new"))
    merged_measures = {
        name: coalesce(f"new.{name}", f"old.{name}") for name in WEATHER_MEASURES
    }
    action = (
        when(isnull("new"), "kept")
        .when(isnull("old"), "inserted")
        .when(measures == col("old"), "unchanged")
        .otherwise("updated")
    )
    return (
        old.join(new, PARK_DAY_KEY, "full")
        .withColumns(merged_measures)
        .select(*PARK_DAY_KEY, action.alias("action"), *WEATHER_MEASURES)
    )


def backfill_measures(
    days: DataFrame, archived: DataFrame, observed: DataFrame
) -> DataFrame:
    """Backfill each `observed` measure from the archive, else the station, and record its source."""
    measures = [name for name in observed.columns if name in WEATHER_MEASURES]
    columns = []
    for name in measures:
        candidates = [
            (source, col(f"{source}.{name}")) for source in ("archive", "station")
        ]
        source_labels = (
            when(value.isNotNull(), source) for source, value in candidates
        )
        columns.append(coalesce(*(value for _, value in candidates)).alias(name))
        columns.append(coalesce(*source_labels, lit("missing")).alias(f"{name}_source"))
    measures_struct = struct(*measures)
    return (
        days.join(
            archived.select(*PARK_DAY_KEY, measures_struct.alias("archive")),
            PARK_DAY_KEY,
            "left",
        )
        .join(
            observed.select(
                *PARK_DAY_KEY, "readings", measures_struct.alias("station")
            ),
            PARK_DAY_KEY,
            "left",
        )
        .select(*PARK_DAY_KEY, zeroifnull("readings").alias("readings"), *columns)
    )
