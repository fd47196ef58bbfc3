"""Build daily weather records from archive responses and find the dates a schedule requires."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    get,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from parkcast.errors import InputError
from parkcast.functions.times import normalize_date_separators, hour_start, padded_date
from parkcast.operators.groups import latest_per_key, join_aggregated
from parkcast.operators.weather import (
    BEARING,
    CONDITION_COLUMNS,
    MEAN_TEMPERATURE,
    PARK_DAY_KEY,
    WIND_SPEED,
    weather_days,
)
from parkcast.schemas import WEATHER_MEASURES
from parkcast.session import checkpoint

TRACKED_MEASURES = [MEAN_TEMPERATURE, WIND_SPEED, BEARING]


def entries(
    responses: DataFrame, measures: Iterable[str] = WEATHER_MEASURES
) -> DataFrame:
    """Explode each parsed response into one row per listed day, with a zero-based `entry_no`."""
    exploded_dates = posexplode(col("daily.time").try_cast("array<date>")).alias(
        "entry_no", "date"
    )
    return responses.select("*", exploded_dates).select(
        *PARK_DAY_KEY,
        "fetched_at",
        "response_id",
        "entry_no",
        *(get(f"daily.{name}", "entry_no").alias(name) for name in measures),
    )


def get_latest_daily_records(
    responses: DataFrame, measures: Iterable[str] = WEATHER_MEASURES
) -> DataFrame:
    """Return the entire latest record per park and day, with the record count as `entries`."""
    latest_record = F.max(struct("fetched_at", "response_id", "entry_no", *measures))
    return (
        entries(responses, measures)
        .groupBy(PARK_DAY_KEY)
        .agg(latest_record.alias("newest"), count("*").alias("entries"))
        .select(
            *PARK_DAY_KEY,
            "newest.response_id",
            "entries",
            *(f"newest.{m}" for m in measures),
        )
    )


def build_revision_history(
    responses: DataFrame, tracked_measures: Iterable[str] = TRACKED_MEASURES
) -> DataFrame:
    """Build an SCD Type 2 history (`version`, `valid_from`, `valid_to`) of tracked daily measures.

    A day can be refetched any number of times. To limit window partition size, changes are detected
    within each fetch hour first, so the window across hours only processes one row per hour.
    """
    fetches = latest_per_key(
        entries(responses), [*PARK_DAY_KEY, "fetched_at"], ["response_id", "entry_no"]
    )
    hour_key = [*PARK_DAY_KEY, "hour"]
    hour_window = Window.partitionBy(hour_key).orderBy("valid_from")
    changes = checkpoint(
        fetches.select(
            *PARK_DAY_KEY,
            hour_start(col("fetched_at")).alias("hour"),
            col("fetched_at").alias("valid_from"),
            struct(*tracked_measures).alias("state"),
        )
        .withColumn("repeats", col("state").eqNullSafe(lag("state").over(hour_window)))
        .filter("NOT repeats")
        .withColumns(
            {
                "place": row_number().over(hour_window),
                "until": lead("valid_from").over(hour_window),
            }
        )
    )

    # An hour's first record is not a change if it matches the previous hour's final state.
    day_window = Window.partitionBy(PARK_DAY_KEY)
    is_carried_over = col("opening").eqNullSafe(
        lag("closing").over(day_window.orderBy("hour"))
    )
    first_change_at = when(col("carried"), col("second_at")).otherwise(col("first_at"))
    later_hours_window = day_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_versions = F.sum(col("places") - col("carried").cast("int")).over(
        day_window.orderBy("hour")
    )
    hourly_summary = (
        changes.groupBy(hour_key)
        .agg(
            min_by("state", "place").alias("opening"),
            max_by("state", "place").alias("closing"),
            F.max("place").alias("places"),
            F.min("valid_from").alias("first_at"),
            F.min("until").alias("second_at"),
        )
        .withColumn("carried", is_carried_over)
        .select(
            *hour_key,
            "carried",
            (cumulative_versions - col("places")).alias("versions_before"),
            F.min(first_change_at).over(later_hours_window).alias("next_change"),
        )
    )
    return (
        changes.join(hourly_summary, hour_key)
        .filter("place > 1 OR NOT carried")
        .selectExpr(
            *PARK_DAY_KEY,
            "int(versions_before + place) AS version",
            "valid_from",
            "coalesce(until, next_change) AS valid_to",
            "state.*",
        )
    )


def scheduled_dates(schedule: DataFrame, required: bool = True) -> DataFrame:
    """Return schedule rows with a non-empty date, adding its dash-separated form as `iso_date`.

    If `required` is true, raise `InputError` when there are none, which indicates a broken export.
    """
    dated_rows = schedule.filter("date != ''")
    if required and dated_rows.isEmpty():
        raise InputError("The schedule has no dates")
    return dated_rows.withColumn("iso_date", normalize_date_separators(col("date")))


def request_date_ranges(schedule: DataFrame) -> DataFrame:
    """Return the date range to request per park, with counts of valid, blank and invalid rows."""
    scheduled_dates(schedule)
    is_blank = expr("coalesce(date, '') = ''")
    return (
        schedule.withColumn("day", padded_date(col("date")))
        .groupBy("site_id")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("day").alias("game_rows"),
            count_distinct("day").alias("game_days"),
            count_if(is_blank).alias("blank_rows"),
            count_if(~is_blank & isnull("day")).alias("bad_rows"),
        )
    )


def schedule_weather(
    schedule: DataFrame, daily_weather: DataFrame, required: bool = True
) -> DataFrame:
    """Left join dated schedule rows to the output of `get_latest_daily_records`.

    Unmatched rows are flagged in `problem`.
    """
    measures = [
        name
        for name in daily_weather.columns
        if name not in (*PARK_DAY_KEY, "response_id", "entries")
    ]
    daily_weather = daily_weather.selectExpr(
        "site_id", "string(date) AS iso_date", "entries", *measures
    )
    dated_rows = scheduled_dates(schedule, required)
    return join_aggregated(
        dated_rows, daily_weather, ["site_id", "iso_date"], "left"
    ).select(
        *schedule.columns,
        *measures,
        when(isnull("entries"), "no weather for the date").alias("problem"),
    )


def backfill_ranges(
    games: DataFrame, weather: DataFrame, max_gap_days: int = 7
) -> DataFrame:
    """Group game days with missing or incomplete weather into date ranges to backfill.

    Dates at most `max_gap_days` apart are merged into the same range.
    """
    complete_days = weather_days(weather).dropna(subset=CONDITION_COLUMNS)
    missing_days = (
        games.dropna(subset=PARK_DAY_KEY)
        .groupBy(PARK_DAY_KEY)
        .count()
        .join(complete_days, PARK_DAY_KEY, "anti")
    )
    park_window = Window.partitionBy("site_id").orderBy("date")
    starts_new_range = datediff("date", lag("date").over(park_window)) > max_gap_days
    return (
        missing_days.withColumn("after_gap", starts_new_range)
        .withColumn("range_no", count_if("after_gap").over(park_window))
        .groupBy("site_id", "range_no")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("needed_days"),
            F.sum("count").alias("games"),
        )
        .drop("range_no")
    )
