"""Today's weather: station readings, current conditions and the live documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from parkcast.operators import comparisons, current, documents, stations
from parkcast.operators.baselines import weather_baselines
from parkcast.operators.columns import accepted
from parkcast.operators.forecasts import LOCATION_COLUMNS
from parkcast.operators.groups import latest_per_key
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs
from parkcast.sources.responses import parse_observations

# Path to the generation timestamp field in each kind of live document.
_GENERATED_AT = {"conditions": "generatedAt", "forecast": "todayForecast.generatedAt"}


def refresh_conditions(inputs: Inputs, every: bool = True) -> DataFrame:
    """Return refreshes with their conditions or `problem`.

    If `every` is false, look back only as far as the last successful refresh.
    """
    readings = inputs.readings()
    if not every:
        refreshes = inputs.read("forecast_refreshes")
        return current.select_latest_conditions(refreshes, inputs.parks(), readings)
    return current.current_conditions(inputs.refreshes(), inputs.parks(), readings)


def publish_live(
    inputs: Inputs, workspace: Workspace, every: bool
) -> dict[str, DataFrame]:
    """Publish the `conditions` and `forecast` documents for each park's latest valid refresh.

    Both kinds are updated in one commit. A park with no newer valid refresh keeps its existing
    documents. With `every`, older refreshes are validated too, so the quarantine lists all failures.
    """
    refreshes_table = workspace.screened("refreshes")
    if not refreshes_table.is_done():
        refreshes_table.replace(refresh_conditions(inputs, every))
    latest_refreshes = latest_per_key(
        refreshes_table.read(), ["site_id"], ["fetched_at", "refresh_id"]
    )
    forecasts = latest_refreshes.select(
        "refresh_id", "site_id", "fetched_at", *LOCATION_COLUMNS, "today.*"
    )
    docs_by_kind = {
        "conditions": documents.conditions(latest_refreshes),
        "forecast": documents.today_forecast(forecasts),
    }
    live_store = workspace.documents("live")
    if live_store.exists():
        for kind, timestamp_field in _GENERATED_AT.items():
            # For the same refresh, prefer the rebuilt document: it reflects late-arriving readings.
            rebuilt = docs_by_kind[kind].withColumn("rebuilt", lit(True))
            combined = (
                live_store.read(kind)
                .withColumn("rebuilt", lit(False))
                .unionByName(rebuilt)
            )
            combined = combined.withColumn(
                "at", col(timestamp_field).cast("timestamp_ntz")
            )
            order_by = ["at", "refresh_id", "rebuilt"]
            docs_by_kind[kind] = latest_per_key(combined, ["site_id"], order_by).drop(
                "at", "rebuilt"
            )
    return live_store.replace_together(docs_by_kind)


def observation_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise every station observation: US units, feels-like temperature and wind labels."""
    parsed = parse_observations(Inputs(spark, data_dir).observations())
    readings = stations.normalise_readings(parsed).select(
        "observation_id",
        "station_id",
        "observed_at",
        "description",
        "temperature_f",
        "feels_like_f",
        "heat_index_f",
        "wind_chill_f",
        "humidity_percent",
        "wind_speed_mph",
        "wind_cardinal",
        "wind_label",
        "problem",
        "body",
    )
    return (
        Workspace(spark, out_dir)
        .screened("readings")
        .replace(readings.distinct())
        .drop("body")
    )


def observation_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each refresh with its park's station, latest reading and next-hour forecast."""
    inputs = Inputs(spark, data_dir)
    refreshes = inputs.refreshes()
    readings = inputs.readings()
    context = current.with_latest_reading(
        refreshes, inputs.parks(), readings, details=current.with_next_hour(refreshes)
    )
    return context.filter("timezone IS NOT NULL").select(
        "refresh_id",
        "site_id",
        "station_id",
        "observation_id",
        "observed_at",
        "next_hour_summary",
        "next_hour_rain_chance",
    )


def current_conditions_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a current-conditions document for each valid refresh, and quarantine the rest."""
    workspace = Workspace(spark, out_dir)
    valid_refreshes = workspace.screened("refreshes").replace(
        refresh_conditions(Inputs(spark, data_dir))
    )
    published = workspace.documents("conditions").replace(
        documents.conditions(valid_refreshes)
    )
    return published.select("refresh_id", "site_id", *documents.conditions_columns())


def weather_refresh_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each park's two live documents, and return the published state of every park."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    live_docs = publish_live(inputs, workspace, every=True)
    refreshes_table = workspace.screened("refreshes")
    counts = (
        refreshes_table.read()
        .unionByName(refreshes_table.quarantined(), allowMissingColumns=True)
        .groupBy("site_id")
        .agg(count("*").alias("refreshes"), count("problem").alias("failed"))
    )
    conditions = live_docs["conditions"].select(
        "site_id", *documents.conditions_columns()
    )
    conditions = conditions.select("site_id", "temperature_f", "comfort", "wind_label")
    return (
        inputs.parks()
        .join(counts, "site_id", "left")
        .join(conditions, "site_id", "left")
        .join(documents.extract_targets(live_docs["forecast"]), "site_id", "left")
        .fillna(0, ["refreshes", "failed"])
        .select(
            "site_id",
            "refreshes",
            "failed",
            "refresh_id",
            "generated_at",
            "temperature_f",
            "comfort",
            "wind_label",
            "high_temperature_f",
            col("wind_speed_mph").alias("forecast_wind_mph"),
            "wind_direction_degrees",
        )
    )


def temperature_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each refresh's temperature with the park's monthly average."""
    inputs = Inputs(spark, data_dir)
    refreshes = inputs.read("forecast_refreshes")
    readings = stations.with_us_units(inputs.readings())
    context = current.with_latest_reading(
        refreshes, inputs.parks(), readings, ["temperature_f"]
    )
    with_baseline = comparisons.with_month_baseline(
        context.filter("timezone IS NOT NULL"),
        coalesce("observed_at", "fetched_at"),
        weather_baselines(inputs.weather()).select(
            "site_id", "month_number", "temperature"
        ),
        "baseline",
    ).withColumn("baseline_f", col("baseline.temperature"))
    return comparisons.with_temperature_trend(
        with_baseline.select(
            "refresh_id", "site_id", "month_number", "temperature_f", "baseline_f"
        )
    )


def comfort_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Excellent, Good, Fair and Rough comfort ratings per park and month."""
    return current.count_comfort_ratings_by_month(
        accepted(refresh_conditions(Inputs(spark, data_dir)))
    )


def station_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nearest listed station with a fresh temperature reading for each refresh."""
    inputs = Inputs(spark, data_dir)
    readings = inputs.readings()
    return stations.find_nearest_fresh_reading(
        inputs.read("forecast_refreshes"), inputs.parks(), readings
    )


def observed_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station readings by park and day, including humidity, which the archive lacks."""
    inputs = Inputs(spark, data_dir)
    return stations.summarise_park_days(inputs.readings(), inputs.parks())


def reading_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature, humidity and wind percentiles for each station."""
    return stations.compute_percentiles(Inputs(spark, data_dir).readings())
