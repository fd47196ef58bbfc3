"""Transformations for half-day and hourly forecasts.

Each refresh stores its periods in one small array, so selecting today's period, pairing days with
nights and finding rain windows are array expressions that need no shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    datediff,
    dayname,
    explode,
    get,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from parkcast.functions.conditions import RAIN_LIKELY
from parkcast.functions.rounding import whole
from parkcast.functions.times import (
    hour_start,
    instant,
    to_local_date,
    padded_date,
    parse_local_timestamp,
)
from parkcast.functions.wind import cardinal_degrees, speed_from_text
from parkcast.operators.columns import with_column_evaluated_once
from parkcast.operators.groups import latest_per_key
from parkcast.operators.weather import PARK_DAY_KEY, daily_fahrenheit
from parkcast.sources.responses import with_hours, with_periods

OUTLOOK_DAYS = 3
LOCATION_COLUMNS = ["name", "city", "timezone", "latitude", "longitude"]
TODAY_COLUMNS = [
    "forecast_date",
    "period_name",
    "summary",
    "high_temperature_f",
    "wind_speed_mph",
    "wind_direction_cardinal",
    "wind_direction_degrees",
]
_REFRESH_COLUMNS = ["refresh_id", "site_id", "fetched_at"]
_RETRY_BLOCK_BITS = 12


def weekday_label(period: Column) -> Column:
    """Return the abbreviated start weekday in the period's UTC offset, else its name or 'Day'."""
    weekday = dayname(parse_local_timestamp(period["startTime"]).cast("date"))
    return coalesce(weekday, period["name"], lit("Day"))


def pair_day_night_periods(periods: Column) -> Column:
    """Return daytime periods with `low` from the following night, else their own temperature."""

    def with_low(period: Column, index: Column) -> Column:
        next_period = get(periods, index + 1)
        night_temperature = when(
            ~next_period["isDaytime"].eqNullSafe(True), next_period["temperature"]
        )
        return period.withField(
            "low", coalesce(night_temperature, period["temperature"])
        )

    return _filter_daytime(transform(periods, with_low))


def outlook_periods(periods: Column, num_days: int = OUTLOOK_DAYS) -> Column:
    """Return the first `num_days` elements of `pair_day_night_periods`."""
    return F.slice(pair_day_night_periods(periods), 1, num_days)


def outlook(periods: Column, num_days: int = OUTLOOK_DAYS) -> Column:
    """Convert `outlook_periods` to the published schema."""
    return transform(
        outlook_periods(periods, num_days),
        lambda period: struct(
            coalesce(period["startTime"], lit("")).alias("date"),
            weekday_label(period).alias("label"),
            coalesce(period["shortForecast"], lit("Forecast unavailable")).alias(
                "summary"
            ),
            period["temperature"].alias("highF"),
            period["low"].alias("lowF"),
        ),
    )


def with_today_forecast(refreshes: DataFrame) -> DataFrame:
    """Add today's forecast as `TODAY_COLUMNS`. Requires `periods` and `timezone`.

    Uses the first daytime period that starts on the park's local date at `fetched_at`. If there is
    none, as in the evening, falls back to the first daytime period listed.
    """
    timezone = col("timezone")
    today = to_local_date(col("fetched_at"), timezone)
    daytime_periods = _filter_daytime(col("periods"))
    today_periods = F.filter(
        daytime_periods, lambda p: _start_date(p, timezone) == today
    )
    selected_period = coalesce(get(today_periods, 0), get(daytime_periods, 0))
    period = col("period")
    return (
        with_column_evaluated_once(refreshes, "period", selected_period)
        .withColumns(
            {
                "forecast_date": period["startTime"],
                "period_name": period["name"],
                "summary": period["shortForecast"],
                "high_temperature_f": period["temperature"],
                "wind_direction_cardinal": period["windDirection"],
                **_wind(period),
            }
        )
        .drop("period")
    )


def today_forecasts(refreshes: DataFrame, parks: DataFrame) -> DataFrame:
    """Return each refresh with its park's location and today's forecast, or a `problem`."""
    park_refreshes = with_periods(refreshes).join(
        parks.select("site_id", *LOCATION_COLUMNS), "site_id", "left"
    )
    problem = when(isnull("timezone"), "unlisted park").when(
        isnull("periods"), "unreadable forecast"
    )
    return (
        with_today_forecast(park_refreshes)
        .withColumn("problem", problem)
        .drop("periods", "hourly_body")
    )


def explode_periods(
    refreshes: DataFrame, periods: Column | str = "periods"
) -> DataFrame:
    """Explode `periods` into rows with a 1-based `position`, the `period` and its parsed wind."""
    exploded = posexplode(periods).alias("position", "period")
    return (
        with_periods(refreshes)
        .select(*_REFRESH_COLUMNS, exploded)
        .withColumns({"position": col("position") + 1, **_wind(col("period"))})
    )


def extract_daily_forecasts(refreshes: DataFrame, parks: DataFrame) -> DataFrame:
    """Return one forecast per refresh and local date, from the first daytime period with a high."""
    timezone = col("timezone")
    daytime_periods = F.filter(
        _filter_daytime(col("periods")), lambda p: p["temperature"].isNotNull()
    )
    park_refreshes = with_periods(refreshes).join(
        parks.select("site_id", "timezone"), "site_id"
    )
    refreshes_with_dates = with_column_evaluated_once(
        park_refreshes.withColumn("days", daytime_periods),
        "dates",
        transform("days", lambda p: _start_date(p, timezone)),
    )
    first_period = try_element_at(
        "days", array_position("dates", col("date")).cast("int")
    )
    period = col("period")
    return (
        refreshes_with_dates.withColumn("date", explode(array_distinct("dates")))
        .filter("date IS NOT NULL")
        .withColumn("period", first_period)
        .select(
            *_REFRESH_COLUMNS,
            "date",
            datediff("date", to_local_date(col("fetched_at"), timezone)).alias(
                "lead_days"
            ),
            period["temperature"].alias("high_f"),
            *(value.alias(name) for name, value in _wind(period).items()),
            period["shortForecast"].alias("summary"),
        )
    )


def compute_accuracy(
    forecasts: DataFrame, actual_days: DataFrame, tolerance_f: int = 5
) -> DataFrame:
    """Compare highs from `extract_daily_forecasts` with observed highs, per park and lead time."""
    actual_highs = actual_days.select(
        *PARK_DAY_KEY, daily_fahrenheit(col("temperature_2m_max")).alias("actual_f")
    )
    count = col("count")
    abs_error = F.abs(col("high_f") - col("actual_f"))
    metrics = {
        "forecast": col("high_f"),
        "actual": col("actual_f"),
        "abs_error": abs_error,
    }
    return (
        forecasts.groupBy(*PARK_DAY_KEY, "lead_days", "high_f")
        .count()
        .join(actual_highs.dropna(), PARK_DAY_KEY)
        .groupBy("site_id", "lead_days")
        .agg(
            F.sum(count).alias("forecasts"),
            *(
                (F.sum(value * count) / F.sum(count)).alias(f"mean_{name}_f")
                for name, value in metrics.items()
            ),
            F.sum(when(abs_error <= tolerance_f, count).otherwise(0)).alias(
                "within_five"
            ),
        )
    )


def summarise_revisions(forecasts: DataFrame) -> DataFrame:
    """Summarise revisions to the highs from `extract_daily_forecasts`, per park and date.

    Aggregates in stages to limit skew: retries sharing a timestamp, then each hour, then the date.
    A park with frequent refreshes or retries never has all its forecasts in one window partition.
    """
    initial_runs = forecasts.select(
        *PARK_DAY_KEY,
        hour_start(col("fetched_at")).alias("hour"),
        "fetched_at",
        shiftright("refresh_id", _RETRY_BLOCK_BITS).alias("id_block"),
        "refresh_id",
        lit(1).alias("forecasts"),
        col("high_f").alias("first_high_f"),
        col("high_f").alias("last_high_f"),
        lit(0).alias("changes"),
        lit(None).cast("int").alias("largest_change_f"),
    )
    retry_runs = _merge_forecast_runs(
        initial_runs, [*PARK_DAY_KEY, "hour", "fetched_at", "id_block"], ["refresh_id"]
    )
    hourly_runs = _merge_forecast_runs(
        retry_runs, [*PARK_DAY_KEY, "hour"], ["fetched_at", "id_block"]
    )
    return _merge_forecast_runs(hourly_runs, PARK_DAY_KEY, ["hour"])


def join_pregame_forecasts(schedule: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Left join each game day to its latest `extract_daily_forecasts` row from before that day."""
    game_days = (
        schedule.groupBy("site_id", padded_date(col("date")).alias("date"))
        .agg(F.count("*").alias("games"))
        .filter("date IS NOT NULL")
    )
    latest_forecasts = latest_per_key(
        forecasts.filter("lead_days > 0"), PARK_DAY_KEY, ["fetched_at", "refresh_id"]
    )
    return game_days.join(
        latest_forecasts.drop("fetched_at", "lead_days"), PARK_DAY_KEY, "left"
    )


def find_rain_windows(
    refreshes: DataFrame, threshold_percent: int = RAIN_LIKELY
) -> DataFrame:
    """Return one row per run of consecutive forecast hours with rain chance above the threshold."""
    rain_chances = transform(
        "hours", lambda hour: whole(hour["probabilityOfPrecipitation"]["value"])
    )

    def is_rain_likely(index: Column) -> Column:
        return (get("chances", index) > threshold_percent).eqNullSafe(True)

    # Threshold crossings come in pairs: a run's start index and its exclusive end index.
    boundaries = F.filter(
        sequence(lit(0), size("chances")),
        lambda i: is_rain_likely(i) != is_rain_likely(i - 1),
    )
    start = col("start")
    num_hours = get("turns", col("turn_no") + 1) - col("start")
    valid_refreshes = (
        with_hours(refreshes)
        .filter("hours IS NOT NULL")
        .withColumn("chances", rain_chances)
    )
    return (
        with_column_evaluated_once(valid_refreshes, "turns", boundaries)
        .select("*", posexplode_outer("turns").alias("turn_no", "start"))
        .filter("turn_no % 2 = 0")
        .select(
            "refresh_id",
            (start + 1).alias("first_position"),
            "site_id",
            num_hours.alias("hours"),
            instant(get("hours", start)["startTime"]).alias("starts_at"),
            array_max(F.slice("chances", start + 1, num_hours)).alias("peak_chance"),
        )
    )


def _merge_forecast_runs(
    runs: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Merge consecutive runs of forecasts into one summary per key."""
    window = Window.partitionBy(keys).orderBy(order_by)
    abs_change = F.abs(col("first_high_f") - lag("last_high_f").over(window))
    return (
        runs.withColumns({"step": abs_change, "place": row_number().over(window)})
        .groupBy(keys)
        .agg(
            F.sum("forecasts").alias("forecasts"),
            min_by("first_high_f", "place").alias("first_high_f"),
            max_by("last_high_f", "place").alias("last_high_f"),
            (F.sum("changes") + count_if(col("step") > 0)).alias("changes"),
            F.max(greatest("largest_change_f", "step")).alias("largest_change_f"),
        )
    )


def _filter_daytime(periods: Column) -> Column:
    return F.filter(periods, lambda period: period["isDaytime"])


def _start_date(period: Column, timezone: Column) -> Column:
    return to_local_date(instant(period["startTime"]), timezone)


def _wind(period: Column) -> dict[str, Column]:
    return {
        "wind_speed_mph": speed_from_text(period["windSpeed"]),
        "wind_direction_degrees": cardinal_degrees(period["windDirection"]),
    }
