"""Jobs that refresh all documents for each park's dashboard page in one run."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    to_json,
)

from parkcast.functions.times import instant
from parkcast.operators import comparisons, documents
from parkcast.plans.baselines import publish_game_baselines, publish_weather_baselines
from parkcast.plans.live import publish_live
from parkcast.plans.profiles import publish_profiles, get_raw_tables
from parkcast.plans.similarity import publish_similarity
from parkcast.session import run_concurrently
from parkcast.sinks import releases
from parkcast.sinks.formats import JSON
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs

# Maps the document name that a page loads to (document kind, headline field, array field).
PAGE_DOCUMENTS = {
    "weather": ("conditions", "current.temperatureF", "forecast"),
    "forecast_similarity": ("similarity", "results.averages.runs", "matches"),
    "weather_averages": (
        "weather_baseline",
        "metrics.all_days.temperature",
        "metrics.by_month",
    ),
    "ball_averages": (
        "game_baseline",
        "metrics.all_games.averages.runs",
        "metrics.by_month",
    ),
}


def publish_pages(
    inputs: Inputs, workspace: Workspace, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    """Publish each park's live documents, both baselines and similarity; return them by kind."""

    def publish_live_and_similarity() -> None:
        targets = documents.extract_targets(
            publish_live(inputs, workspace, every=False)["forecast"]
        )
        publish_similarity(
            inputs.history(), workspace, "park_similarity", targets, as_of=as_of
        )

    run_concurrently(
        workspace.spark,
        [
            publish_live_and_similarity,
            lambda: publish_weather_baselines(
                workspace, inputs.weather(as_stored=True), as_of
            ),
            lambda: publish_game_baselines(workspace, inputs.games(), as_of),
        ],
    )
    return {
        "conditions": workspace.documents("live").read("conditions"),
        "today_forecast": workspace.documents("live").read("forecast"),
        "weather_baseline": workspace.documents("weather_baseline").read(),
        "game_baseline": workspace.documents("game_baseline").read(),
        "similarity": workspace.documents("park_similarity").read(),
    }


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Refresh all page documents, and return the values displayed on each park's page.

    An interrupted job resumes after its completed stages, unless the inputs have changed.
    """
    inputs = Inputs(spark, data_dir)
    with Workspace(spark, out_dir).resumable(
        "dashboard", _input_fingerprint(inputs), as_of
    ) as run:
        page_docs = publish_pages(inputs, run, as_of)

    summary = page_docs["conditions"].select(
        "site_id",
        "refresh_id",
        "location.timezone",
        size("forecast").alias("outlook_days"),
        *documents.conditions_columns(),
    )
    observed_at = instant(col("updated_at"))
    for kind in ("weather_baseline", "game_baseline"):
        monthly_baselines = documents.extract_monthly_baselines(page_docs[kind])
        summary = comparisons.with_month_baseline(
            summary, observed_at, monthly_baselines, kind
        )
    summary = summary.withColumn("baseline_f", col("weather_baseline.temperature"))
    similarity = page_docs["similarity"].select(
        "site_id", *documents.similarity_columns()
    )
    return (
        comparisons.with_temperature_trend(summary)
        .join(similarity, "site_id", "left")
        .selectExpr(
            "site_id",
            "refresh_id",
            "temperature_f",
            "comfort",
            "month_number",
            "trend",
            "degrees",
            "outlook_days",
            "matched_game_count",
            "runs AS similar_runs",
            "home_runs AS similar_home_runs",
            "game_time_minutes AS similar_minutes",
            "game_baseline.runs AS month_runs",
            "game_baseline.home_runs AS month_home_runs",
            "game_baseline.game_time_minutes AS month_minutes",
        )
    )


def park_page_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Release all parks' page documents behind `pages/current.json`, and list what each page finds.

    Readers get the old release or the new one, and a stopped run leaves the old one in place.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    with workspace.resumable("release", _input_fingerprint(inputs), as_of) as run:
        page_docs = publish_pages(inputs, run, as_of)
        parks = inputs.parks().select("site_id")
        for name, (kind, *_) in PAGE_DOCUMENTS.items():
            nested_docs = page_docs[kind].select("site_id", struct("*").alias(name))
            parks = parks.join(nested_docs, "site_id", "left")
        releases.release(workspace.root / "pages", parks)

    def build_summary(
        name: str, kind: str, headline_field: str, array_field: str
    ) -> Column:
        is_live = "refresh_id" in page_docs[kind].columns
        refresh_id = col(f"{name}.refresh_id") if is_live else lit(None)
        return struct(
            lit(name).alias("document"),
            isnotnull(name).alias("found"),
            refresh_id.cast("bigint").alias("refresh_id"),
            col(f"{name}.{headline_field}").cast("double").alias("headline"),
            array_size(f"{name}.{array_field}").alias("entries"),
        )

    summaries = (build_summary(name, *spec) for name, spec in PAGE_DOCUMENTS.items())
    released = releases.read_current(workspace.root / "pages", parks.schema)
    return released.select("site_id", inline(array(*summaries)))


def report_documents_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish all six kinds of report for every park, and return each `document` as a JSON string.

    A park that lacks the inputs for a kind gets a null document. Unless `as_of` is given, reports
    use the timestamp of the last refresh, so the export is deterministic.
    """
    inputs = Inputs(spark, data_dir)
    as_of = as_of or _get_last_refresh_time(inputs)
    with Workspace(spark, out_dir).resumable(
        "export", _input_fingerprint(inputs), as_of
    ) as run:
        page_docs, profiles = run_concurrently(
            spark,
            [
                lambda: publish_pages(inputs, run, as_of),
                lambda: publish_profiles(run, get_raw_tables(inputs), as_of),
            ],
        )
    docs_by_kind = {**page_docs, "profile": profiles}

    def serialize_documents(kind: str, docs: DataFrame) -> DataFrame:
        body = struct(*(name for name in docs.columns if not name.endswith("_id")))
        document_json = to_json(body, JSON.options).alias("document")
        return docs.select("site_id", lit(kind).alias("kind"), document_json)

    serialized = reduce(
        DataFrame.unionByName,
        (serialize_documents(*item) for item in docs_by_kind.items()),
    )
    expected = inputs.parks().select(
        "site_id", explode(lit(list(docs_by_kind))).alias("kind")
    )
    return expected.join(serialized, ["site_id", "kind"], "left")


def _input_fingerprint(inputs: Inputs) -> tuple:
    feeds = "forecast_refreshes", "readings"
    return inputs.fingerprint("ballparks", *feeds, "gamestats", "gameday_weather")


def _get_last_refresh_time(inputs: Inputs) -> datetime | None:
    latest = inputs.read("forecast_refreshes").agg(F.max("fetched_at")).first()[0]
    return latest and latest.replace(tzinfo=UTC)
