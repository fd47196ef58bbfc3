"""Weather station transformations. `readings` are parsed observations that passed validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    every,
    explode,
    get,
    hypot,
    isnotnull,
    lag,
    lit,
    make_dt_interval,
    percentile_approx,
    pmod,
    posexplode_outer,
    radians,
    regexp_extract,
    sequence,
    sin,
    struct,
    when,
)

from parkcast.functions.conditions import HOT_F, feels_like, wind_label
from parkcast.functions.rounding import whole
from parkcast.functions.times import hour_start, to_local_date
from parkcast.functions.units import fahrenheit, mph
from parkcast.functions.wind import field_flow, observed_cardinal
from parkcast.operators.columns import accepted
from parkcast.operators.groups import latest_per_key
from parkcast.operators.timeline import find_asof_events, join_asof_events
from parkcast.operators.weather import BEARING, MEAN_TEMPERATURE, WIND_SPEED
from parkcast.sources.responses import MEASUREMENTS, parse_observations

READING_KEY = ["station_id", "observed_at"]
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of `percentile_approx` is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def parse_valid_readings(observations: DataFrame) -> DataFrame:
    """Parse observations and keep those with a valid body and timestamp."""
    return accepted(parse_observations(observations)).drop("body")


def station_id(url: Column) -> Column:
    """Extract the station ID from the last path segment of its URL."""
    return regexp_extract(url, r"([^/]*)/*\z", 1)


def with_first_station(parks: DataFrame) -> DataFrame:
    """Replace each park's station list with the `station_id` of its nearest station, if any."""
    nearest_station = station_id(get("observation_stations", 0))
    return parks.withColumn("station_id", nearest_station).drop("observation_stations")


def with_us_units(readings: DataFrame) -> DataFrame:
    """Add each measurement in US units, rounded to an integer."""
    temperatures = {
        f"{name}_f": whole(fahrenheit(col(f"{name}_c")))
        for name in ("temperature", "heat_index", "wind_chill")
    }
    return readings.withColumns(
        {
            **temperatures,
            "humidity_percent": whole(col("humidity")),
            "wind_speed_mph": whole(mph(col("wind_kmh"))),
        }
    )


def normalise_readings(readings: DataFrame) -> DataFrame:
    """Add US units, wind labels and `feels_like_f`, which fills a null heat index or wind chill."""
    feels_like_f = feels_like(
        col("temperature_f"), col("heat_index_f"), col("wind_chill_f")
    )
    cardinal = observed_cardinal(col("bearing"))
    return with_us_units(readings).withColumns(
        {
            "feels_like_f": feels_like_f,
            "heat_index_f": coalesce("heat_index_f", feels_like_f),
            "wind_chill_f": coalesce("wind_chill_f", feels_like_f),
            "wind_cardinal": cardinal,
            "wind_label": wind_label(col("wind_speed_mph"), cardinal),
        }
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the last-fetched reading per station and timestamp, as later fetches are corrections."""
    return latest_per_key(readings, READING_KEY, ["observation_id"])


def summarise_park_days(readings: DataFrame, parks: DataFrame) -> DataFrame:
    """Compute station statistics in US units per park and local date."""
    temperature = fahrenheit(col("temperature_c"))
    return _aggregate_by_park_day(
        readings,
        parks,
        F.min(temperature).alias("min_temp_f"),
        avg(temperature).alias("mean_temp_f"),
        F.max(temperature).alias("max_temp_f"),
        avg("humidity").alias("mean_humidity"),
        F.max(mph(col("wind_kmh"))).alias("max_wind_mph"),
    )


def compute_daily_measures(readings: DataFrame, parks: DataFrame) -> DataFrame:
    """Compute the archive's daily temperature and wind columns from each park's station readings.

    The bearing is the direction of the summed wind vectors, or null if they cancel out.
    """
    angle = radians("bearing")
    east, north = (F.sum(col("wind_kmh") * trig_fn(angle)) for trig_fn in (sin, cos))
    degrees = F.round(F.round(pmod(F.degrees(atan2(east, north)), lit(360)), 6))
    return _aggregate_by_park_day(
        readings,
        parks,
        F.max("temperature_c").alias("temperature_2m_max"),
        F.min("temperature_c").alias("temperature_2m_min"),
        avg("temperature_c").alias(MEAN_TEMPERATURE),
        F.max("wind_kmh").alias(WIND_SPEED),
        when(hypot(east, north) >= 1e-6, degrees.cast("int") % 360).alias(BEARING),
    )


def _aggregate_by_park_day(
    readings: DataFrame, parks: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Compute the reading count and `agg_exprs` per park and local date.

    Each station and time zone is aggregated once, even when several parks share them.
    """
    join_keys = ["station_id", "timezone"]
    parks = with_first_station(parks).select("site_id", *join_keys)
    daily_stats = (
        deduplicate_readings(readings)
        .join(parks.select(join_keys).distinct(), "station_id")
        .groupBy(
            *join_keys, to_local_date(col("observed_at"), col("timezone")).alias("date")
        )
        .agg(count("*").alias("readings"), *agg_exprs)
    )
    return parks.join(daily_stats, join_keys).drop(*join_keys)


def station_hours(readings: DataFrame) -> DataFrame:
    """Aggregate readings per station and UTC hour.

    A reading is late if it was fetched more than an hour after it was observed.
    """
    columns = [
        "observation_id",
        *READING_KEY,
        "fetched_at",
        "temperature_c",
        "humidity",
        "wind_kmh",
    ]
    return (
        readings.select(columns)
        .distinct()
        .groupBy("station_id", hour_start(col("observed_at")).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            avg(fahrenheit(col("temperature_c"))).alias("mean_temp_f"),
            avg("humidity").alias("mean_humidity"),
            F.max(mph(col("wind_kmh"))).alias("max_wind_mph"),
            count_if(col("fetched_at") > _add_hours("observed_at", 1)).alias(
                "late_readings"
            ),
        )
    )


def compute_percentiles(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature_c", "humidity", "wind_kmh"),
) -> DataFrame:
    """Compute approximate `PERCENTILES` per station and measure using fixed-size sketches."""
    unpivoted = (
        readings.select("observation_id", "station_id", *measures)
        .distinct()
        .withColumnsRenamed(MEASUREMENTS)
        .unpivot(
            "station_id", [MEASUREMENTS[name] for name in measures], "measure", "value"
        )
        .dropna()
    )
    percentiles = percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return unpivoted.groupBy("station_id", "measure").agg(
        count("*").alias("value_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def find_nearest_fresh_reading(
    refreshes: DataFrame, parks: DataFrame, readings: DataFrame, max_age_hours: int = 2
) -> DataFrame:
    """For each refresh, return the reading of the first listed station with a fresh temperature."""
    park_stations = parks.select(
        "site_id", posexplode_outer("observation_stations").alias("index", "url")
    ).select(
        "site_id",
        (col("index") + 1).alias("station_position"),
        station_id(col("url")).alias("station_id"),
    )
    probes = refreshes.select("refresh_id", "site_id", "fetched_at").join(
        park_stations, "site_id"
    )
    events = readings.select(*READING_KEY, "observation_id", "temperature_c")
    has_temp = isnotnull("event.temperature_c")
    matches = find_asof_events(
        probes, events, "station_id", "fetched_at", "observed_at", has_temp
    )
    is_fresh = col("fetched_at") <= _add_hours("observed_at", max_age_hours)
    candidate = struct("station_position", "station_id", "observed_at", "temperature_c")
    return (
        join_asof_events(probes, matches, "station_id", "fetched_at")
        .groupBy("refresh_id", "site_id")
        .agg(F.min(when(is_fresh, candidate)).alias("chosen"))
        .select("refresh_id", "site_id", "chosen.*")
    )


def wind_turns(readings: DataFrame, lookback_hours: int = 2) -> DataFrame:
    """Return readings where the wind reversed between blowing in and out within `lookback_hours`.

    Calm and crosswind readings are ignored. The window is partitioned by station and day, and each
    partition includes the last hours of the previous day to catch reversals across midnight.
    """
    observed_date = col("observed_at").cast("date")
    scan_days = sequence(
        observed_date, _add_hours("observed_at", lookback_hours).cast("date")
    )
    day_window = Window.partitionBy("station_id", "scan_day").orderBy("observed_at")
    return (
        deduplicate_readings(readings)
        .withColumn("wind", field_flow(col("bearing")))
        .filter("wind_kmh > 0 AND wind != 'cross'")
        .withColumn("scan_day", explode(scan_days))
        .withColumns(
            {
                "previous_at": lag("observed_at").over(day_window),
                "turned": col("wind") != lag("wind").over(day_window),
            }
        )
        .filter(col("turned") & (col("scan_day") == observed_date))
        .filter(col("observed_at") <= _add_hours("previous_at", lookback_hours))
        .select(*READING_KEY, "previous_at", "wind", "wind_kmh")
    )


def filter_hot_readings(readings: DataFrame) -> DataFrame:
    """Return normalised readings whose feels-like temperature exceeds `HOT_F`."""
    return normalise_readings(readings).filter(col("feels_like_f") > HOT_F)


def build_hourly_heat_spells(
    hot_readings: DataFrame, counted: Column | None = None
) -> DataFrame:
    """Aggregate hot readings into one heat spell per station and hour, as input to `merge_spells`.

    If `counted` is given, a timestamp adds to `hot_instants` only if all its readings satisfy it.
    """
    return (
        hot_readings.groupBy(READING_KEY)
        .agg(
            F.max("feels_like_f").alias("feels_like_f"),
            every(lit(True) if counted is None else counted).alias("counted"),
        )
        .groupBy("station_id", hour_start(col("observed_at")).alias("hour"))
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            count_if("counted").alias("hot_instants"),
            F.max("feels_like_f").alias("peak_feels_like_f"),
        )
        .drop("hour")
    )


def merge_spells(spells: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Merge each station's heat spells that overlap or are less than `gap_hours` apart."""
    station_window = Window.partitionBy("station_id").orderBy("started_at")
    latest_end = F.max("ended_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn("latest_end", latest_end)
        .withColumn(
            "after_break", col("started_at") >= _add_hours("latest_end", gap_hours)
        )
        .withColumn("spell_no", count_if("after_break").over(station_window))
        .groupBy("station_id", "spell_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("hot_instants").alias("hot_instants"),
            F.max("peak_feels_like_f").alias("peak_feels_like_f"),
        )
        .drop("spell_no")
    )


def _add_hours(timestamp_col: str, hours: int) -> Column:
    return col(timestamp_col) + make_dt_interval(hours=lit(hours))
