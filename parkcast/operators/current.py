"""Build each park's current conditions from station readings and forecasts as of each refresh."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from parkcast.functions.conditions import comfort, condition_summary
from parkcast.functions.rounding import whole
from parkcast.functions.times import to_local_date
from parkcast.operators.forecasts import (
    LOCATION_COLUMNS,
    TODAY_COLUMNS,
    outlook,
    with_today_forecast,
)
from parkcast.operators.groups import top_n_per_key
from parkcast.operators.stations import (
    READING_KEY,
    normalise_readings,
    with_first_station,
)
from parkcast.operators.timeline import find_asof_events, join_asof_events
from parkcast.session import checkpoint
from parkcast.sources.responses import MEASUREMENTS, with_hours, with_periods

COMFORT_RATINGS = ["Excellent", "Good", "Fair", "Rough"]
_DISPLAY_COLUMNS = ["updated_at", "description", *MEASUREMENTS]


def with_next_hour(refreshes: DataFrame) -> DataFrame:
    """Add the first forecast hour's summary and rain chance, and a `has_hours` flag."""
    first_hour = get("hours", 0)
    return (
        with_hours(refreshes)
        .withColumns(
            {
                "has_hours": isnotnull("hours"),
                "next_hour_summary": first_hour["shortForecast"],
                "next_hour_rain_chance": first_hour["probabilityOfPrecipitation"][
                    "value"
                ],
            }
        )
        .drop("hours")
    )


def with_latest_reading(
    refreshes: DataFrame,
    parks: DataFrame,
    readings: DataFrame,
    reading_columns: Sequence[str] = (),
    details: DataFrame | None = None,
) -> DataFrame:
    """Join each refresh to its park, its station and the latest reading as of `fetched_at`.

    Adds the reading's id, timestamp and `reading_columns`. Refreshes of unlisted parks get a null
    `timezone`. If given, `details` holds the same refreshes with expensive derived columns. The
    result is joined onto `details`, while the as-of lookup scans only `refreshes`.
    """
    parks = with_first_station(parks).select("site_id", *LOCATION_COLUMNS, "station_id")
    events = readings.select(*READING_KEY, "observation_id", *reading_columns)
    probes = refreshes.join(parks, "site_id")
    asof_matches = find_asof_events(
        probes, events, "station_id", "fetched_at", "observed_at"
    )
    park_refreshes = (refreshes if details is None else details).join(
        parks, "site_id", "left"
    )
    return join_asof_events(park_refreshes, asof_matches, "station_id", "fetched_at")


def current_conditions(
    refreshes: DataFrame, parks: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each refresh with its conditions, `outlook` and `today` forecast, or a `problem`."""
    parsed = _parse_refreshes(refreshes).join(
        parks.select("site_id", "timezone"), "site_id", "left"
    )
    details = _with_forecasts(parsed).drop("timezone")
    return _with_labels_and_problem(
        with_latest_reading(refreshes, parks, readings, _DISPLAY_COLUMNS, details)
    )


def select_latest_conditions(
    refreshes: DataFrame, parks: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return a subset of `current_conditions` that includes each park's latest valid refresh.

    Candidates are identified from keys and reading timestamps. Each park's latest candidate is
    parsed first. Older ones are parsed in growing batches, only for parks with no valid result yet.
    """
    refresh_keys = refreshes.select("refresh_id", "site_id", "fetched_at")
    candidates = with_latest_reading(
        refresh_keys, parks, readings, _DISPLAY_COLUMNS
    ).filter("observation_id IS NOT NULL")
    pending = checkpoint(candidates)
    payloads = refreshes.drop("site_id", "fetched_at")
    results, offset, limit = [], 0, 1
    while True:
        latest = top_n_per_key(
            pending, ["site_id"], [desc("fetched_at"), desc("refresh_id")], limit
        )
        batch = latest.filter(col("position") > offset).join(payloads, "refresh_id")
        results.append(
            checkpoint(
                _with_labels_and_problem(_with_forecasts(_parse_refreshes(batch)))
            )
        )
        # A park with fewer failures than the batch size has a valid refresh or no candidates left.
        failure_counts = (
            results[-1].filter("problem IS NOT NULL").groupBy("site_id").count()
        )
        unresolved = failure_counts.filter(col("count") == limit - offset)
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, results).drop("position")
        pending = pending.join(unresolved, "site_id", "left_semi")
        offset = limit
        limit = 4 * limit


def _parse_refreshes(refreshes: DataFrame) -> DataFrame:
    return with_periods(with_next_hour(refreshes))


def _with_forecasts(parsed: DataFrame) -> DataFrame:
    """Replace `periods` with the published `outlook` and `today` columns. Requires `timezone`."""
    forecast_columns = {
        "outlook": outlook(col("periods")),
        "today": struct(*TODAY_COLUMNS),
    }
    return (
        with_today_forecast(parsed)
        .withColumns(forecast_columns)
        .drop("periods", *TODAY_COLUMNS)
    )


def _with_labels_and_problem(refreshes: DataFrame) -> DataFrame:
    """Add display labels and `problem` to refreshes already joined to readings and forecasts."""
    rain_chance = zeroifnull(whole(col("next_hour_rain_chance")))
    problem = (
        when(isnull("timezone"), "unlisted park")
        .when(isnull("station_id"), "no station")
        .when(isnull("observation_id"), "no reading")
        .when(isnull("outlook"), "unreadable forecast")
        .when(~col("has_hours"), "unreadable hourly forecast")
    )
    return normalise_readings(refreshes).withColumns(
        {
            "summary": condition_summary(col("description"), col("next_hour_summary")),
            "rain_chance_percent": rain_chance,
            "comfort": comfort(
                col("temperature_f"), col("humidity_percent"), rain_chance
            ),
            "problem": problem,
        }
    )


def count_comfort_ratings_by_month(conditions: DataFrame) -> DataFrame:
    """Count each comfort rating per park and local calendar month."""
    month = F.month(to_local_date(col("fetched_at"), col("timezone")))
    return conditions.groupBy("site_id", month.alias("month_number")).agg(
        count("*").alias("reports"),
        *(
            count_if(col("comfort") == rating).alias(rating.lower())
            for rating in COMFORT_RATINGS
        ),
        avg("feels_like_f").alias("mean_feels_like_f"),
    )
