"""Test the physical plan properties that keep jobs fast and balanced on large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha1, when

from parkcast.models import effects
from parkcast.operators import nearest, similarity
from parkcast.operators.games import join_deduplicated_weather
from parkcast.operators.groups import evenly, latest_per_key, join_aggregated
from parkcast.operators.tolerance import FORECAST_COLUMNS, join_within_tolerance
from parkcast.operators.weather import enrich, weather_days
from parkcast.plans import similarity as similarity_jobs
from parkcast.plans.forecasts import (
    forecast_outlook,
    rain_windows,
    scheduled_game_forecasts,
)
from parkcast.plans.live import observed_daily_weather, reading_percentiles_approx
from parkcast.plans.steps.feeds import today_period
from parkcast.plans.steps.games import similar_game_summary
from parkcast.session import checkpoint
from parkcast.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    create_df,
    create_input_df,
    physical_plan,
    settings,
    target,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_skewed_df(spark) -> DataFrame:
    """Create a skewed DataFrame in which half the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(0, 40_000, 1, 8).select(
        key.alias("key"), sha1(F.hex("id")).alias("text")
    )


def test_join_aggregated_splits_skewed_partitions(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        joined = join_aggregated(
            create_skewed_df(spark),
            create_skewed_df(spark).groupBy("key").count(),
            ["key"],
        )
        assert len(joined.collect()) == 40_000
        assert "skew=true" in physical_plan(joined)


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    plan = physical_plan(latest_per_key(create_skewed_df(spark), ["key"], ["text"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_similarity_search_joins_on_grid_cells_and_prunes_game_columns(
    spark, sample_dir
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = physical_plan(similar_game_summary(spark, sample_dir))
    assert re.search(
        r"Join \[site_id\S+ _temperature_cell\S+ _speed_cell\S+ _bearing_cell", plan
    )
    assert "Broadcast" not in plan
    [scanned_columns] = re.findall(
        r"FileScan parquet \[([^\]]*home_score[^\]]*)\]", plan
    )
    assert len(scanned_columns.split(",")) == 7


@pytest.mark.parametrize("keys", [["site_id"], []], ids=["own park", "all parks"])
def test_grid_join_avoids_broadcast(spark, awkward_dir, keys):
    inputs = Inputs(spark, awkward_dir)
    targets = inputs.targets().select(*keys, *FORECAST_COLUMNS)
    matches = join_within_tolerance(targets, weather_days(inputs.weather()), keys=keys)
    assert matches.collect()
    assert "Broadcast" not in physical_plan(matches)


def test_outlook_uses_sort_merge_join_for_historical_days(spark, awkward_dir):
    result = similarity_jobs.outlook_similar_games(spark, awkward_dir)
    assert_matches_sql(result, "outlook_similar_games", awkward_dir)
    join_strategies = re.findall(
        r"(\w+Join)\S* \[site_id\S+ _temperature_cell", physical_plan(result)
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_backtest_replicates_days_only_across_bearing_cells(spark, awkward_dir):
    result = similarity_jobs.similarity_backtest(spark, awkward_dir)
    assert_matches_sql(result, "similarity_backtest", awkward_dir)
    assert set(re.findall(r"_\w+_cell", physical_plan(result))) == {"_bearing_cell"}


def test_nearest_neighbor_search_avoids_broadcast(spark, awkward_dir):
    result = similarity_jobs.nearest_weather_games(spark, awkward_dir)
    assert_matches_sql(result, "nearest_weather_games", awkward_dir)
    assert "Broadcast" not in physical_plan(result)


def test_bounding_boxes_are_shuffled_once_per_query_batch(spark, monkeypatch):
    shuffled_row_counts = []

    def evenly_spy(df: DataFrame, keys: list[str]) -> DataFrame:
        shuffled_row_counts.append(df.count())
        return evenly(df, keys)

    monkeypatch.setattr(nearest, "evenly", evenly_spy)
    targets = create_input_df(
        spark, "forecast_targets", [target(n, high=n) for n in range(100)]
    )
    schema = "site_id bigint, day int, temp_f double, wind_mph double, bearing int"
    days = create_df(spark, schema, [(1, 1, 68.0, 10.0, 200)])
    assert nearest.nearest(targets, days, ["site_id"], ["day"]).count() == 100
    # Two batches at each of the two levels, then one candidate cell per query.
    assert shuffled_row_counts == [2, 2, 100]


def test_small_query_batches_preserve_nearest_games(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(nearest, "QUESTIONS_PER_BATCH", 2)
    result = similarity_jobs.nearest_weather_games(spark, awkward_dir)
    assert_matches_sql(result, "nearest_weather_games", awkward_dir)


def test_game_weather_join_avoids_broadcast(spark, awkward_dir):
    games = join_deduplicated_weather(*Inputs(spark, awkward_dir).history()).select(
        "game_id", "temp_f"
    )
    assert games.collect()
    assert "Broadcast" not in physical_plan(games)


def test_effects_fit_avoids_broadcast_at_every_step(spark, monkeypatch):
    plans = []

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(effects, "checkpoint", checkpoint_spy)
    train_df = spark.range(12).selectExpr("id % 2 AS park", "id % 3 AS team")
    train_df = train_df.withColumn("runs", expr("4 * park + 3 * team"))
    model = effects.fit(train_df, ["park", "team"], "runs", penalty=2)
    assert {
        f"{factor}{level}": effect for factor, level, effect in model.collect()
    } == (
        pytest.approx(
            {
                "mean": 5,
                "park0": -1.5,
                "park1": 1.5,
                "team0": -2,
                "team1": 0,
                "team2": 2,
            }
        )
    )
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize(
    "job",
    [
        observed_daily_weather,
        reading_percentiles_approx,
        scheduled_game_forecasts,
        rain_windows,
    ],
)
def test_each_json_body_is_parsed_once(spark, sample_dir, job):
    assert physical_plan(job(spark, sample_dir)).count("from_json(") == 1


@pytest.mark.parametrize("job", [forecast_outlook, rain_windows, today_period])
def test_per_forecast_transforms_require_no_shuffle(spark, sample_dir, job):
    assert "ENSURE_REQUIREMENTS" not in physical_plan(job(spark, sample_dir))


def test_single_forecast_bounds_are_pushed_down_to_scans(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    targets = create_input_df(
        spark, "forecast_targets", [target(1, high=74, site_id=7)]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        history = similarity.prefilter_history(
            targets, inputs.games(), inputs.weather()
        )
        games_plan, weather_plan = map(physical_plan, history)
    assert "LessThanOrEqual(site_id,7)" in games_plan
    assert "GreaterThanOrEqual(temperature_2m_mean,20.0)" in weather_plan


def test_enrichment_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, capsys
):
    enrich(Inputs(spark, sample_dir).weather()).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8000


def test_splitting_skewed_days_preserves_matches(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(similarity, "GAMES_PER_SLICE", 2)
    matches = similarity_jobs.similar_games(spark, awkward_dir)
    assert_matches_sql(matches, "similar_games", awkward_dir)
