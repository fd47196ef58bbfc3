"""Test models and estimates against NumPy reference solutions and on held-out games."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from parkcast.errors import ConvergenceError
from parkcast.models import least_squares
from parkcast.models.generalized import GeneralizedModel
from parkcast.plans import learning, live, profiles, similarity
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs
from tests.support import (
    create_df,
    game,
    read_published,
    collect_sorted_rows,
    run_reference_sql,
    target,
    weather,
    write_tables,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def played_games(data_dir) -> pd.DataFrame:
    games = run_reference_sql("played_games", data_dir).to_pandas()
    return games.assign(
        season=pd.to_datetime(games.date).dt.year,
        high=(games.temperature_2m_max * 9 / 5 + 32).round(1),
        out_wind=games.wind_mph * np.cos(np.radians(games.bearing - 202.5)),
        north=games.wind_mph * np.cos(np.radians(games.bearing)),
        east=games.wind_mph * np.sin(np.radians(games.bearing)),
    )


def build_design_matrix(df: pd.DataFrame, features) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[features]])


def fit_glm_newton(
    x: np.ndarray, y: np.ndarray, inverse_link, variance_fn
) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        mu = inverse_link(x @ weights)
        weights += np.linalg.solve((x.T * variance_fn(mu)) @ x, x.T @ (y - mu))
    return weights


def test_outcome_regressions_match_numpy_least_squares(spark, data_dir):
    features = ["temp_f", "out_wind", "precipitation_sum"]
    labels = {"runs": "total_runs", "home_runs": "total_home_runs"}
    fits = learning.outcome_weather_regression(spark, data_dir).collect()
    assert len(fits) == 3
    for outcome, count, *coefficients, rmse in fits:
        label = labels.get(outcome, outcome)
        games = played_games(data_dir).dropna(subset=[*features, label])
        expected, residual, *_ = np.linalg.lstsq(
            build_design_matrix(games, features), games[label]
        )
        assert count == len(games)
        assert [*coefficients, rmse] == pytest.approx(
            [*expected, (residual[0] / count) ** 0.5], 1e-8
        )


def test_park_wind_models_match_numpy_least_squares(spark, data_dir):
    features = ["temp_f", "north", "east"]
    games = played_games(data_dir).dropna(subset=[*features, "total_home_runs"])
    expected = []
    for site, site_games in games.groupby("site_id"):
        if len(site_games) >= 30:
            coefficients = np.linalg.lstsq(
                build_design_matrix(site_games, features), site_games.total_home_runs
            )[0]
            expected.append(
                [site, len(site_games), *coefficients, np.hypot(*coefficients[2:])]
            )
    assert expected
    np.testing.assert_allclose(
        collect_sorted_rows(learning.park_wind_models(spark, data_dir)),
        expected,
        atol=1e-9,
    )


def test_rank_deficient_fit_returns_nulls(spark):
    groups = {
        "constant": [(0.1, n, n) for n in range(9)],
        "collinear": [(n * 0.1, n * 0.3 + 7, n % 2) for n in range(9)],
        "noise only": [(n, n % 3 * 1e-16, n) for n in range(9)],
        "too few": [(1, 2, 3), (2, 1, 3), (None, 5, 5)],
        "exact": [(a, b, 1 + 2 * a - b) for a in range(3) for b in range(3)],
    }
    samples = [(name, *row) for name, rows in groups.items() for row in rows]
    df = create_df(spark, "name string, a double, b double, y double", samples)
    fits = least_squares.fit(df, ["name"], {"per_a": "a", "per_b": "b"}, "y")
    actual = {name: fit_values for name, _, *fit_values in fits.collect()}
    assert actual.pop("exact") == pytest.approx([1, 2, -1, 0], abs=1e-7)
    assert all(fit_values == [None] * 4 for fit_values in actual.values())


def test_home_run_model_matches_poisson_mle(spark, data_dir, out_dir):
    features = ["high", "out_wind"]
    games = played_games(data_dir).dropna(subset=[*features, "total_home_runs"])
    weights = fit_glm_newton(
        build_design_matrix(games, features),
        games.total_home_runs.to_numpy(),
        np.exp,
        lambda mu: mu,
    )
    targets = (
        run_reference_sql("complete_targets", data_dir)
        .to_pandas()
        .sort_values("target_id")
    )
    targets["high"] = targets.high_temperature_f
    wind_angle = np.radians(targets.wind_direction_degrees - 202.5)
    targets["out_wind"] = targets.wind_speed_mph * np.cos(wind_angle)
    expected = np.column_stack(
        [targets.target_id, np.exp(build_design_matrix(targets, features) @ weights)]
    )

    result = learning.home_run_forecast_model(spark, data_dir, out_dir)
    np.testing.assert_allclose(collect_sorted_rows(result), expected, rtol=1e-6)
    saved_model = GeneralizedModel.from_table(
        Workspace(spark, out_dir).table("home_run_model").read()
    )
    assert [saved_model.intercept, *saved_model.slopes.values()] == pytest.approx(
        weights
    )


def test_high_scoring_classifier_matches_logistic_mle_on_earlier_seasons(
    spark, data_dir, out_dir
):
    def logistic(logits):
        return 1 / (1 + np.exp(-logits))

    features = ["temp_f", "out_wind"]
    games = (
        played_games(data_dir)
        .dropna(subset=[*features, "total_runs"])
        .sort_values("game_id")
    )
    games["label"] = games.total_runs >= 10
    train, test = (
        games[(games.season == games.season.max()) == is_test]
        for is_test in (False, True)
    )
    weights = fit_glm_newton(
        build_design_matrix(train, features),
        train.label.to_numpy(),
        logistic,
        lambda p: p * (1 - p),
    )
    probabilities = logistic(build_design_matrix(test, features) @ weights)

    result = learning.high_scoring_classifier(spark, data_dir, out_dir)
    np.testing.assert_allclose(
        collect_sorted_rows(result),
        np.column_stack([test.game_id, test.label, probabilities]),
        1e-6,
    )
    [report] = read_published(out_dir, "reports/high_scoring_model")
    assert report["log_loss"] == pytest.approx(
        -np.log(np.where(test.label, probabilities, 1 - probabilities)).mean()
    )


@pytest.mark.parametrize(
    "days", [["2024-07-01"], ["2023-07-01", "2023-07-02", "2024-07-01"]]
)
def test_models_handle_insufficient_training_data(spark, tmp_path, days):
    input_dir = write_tables(
        tmp_path,
        gamestats=[game(game_id, day) for game_id, day in enumerate(days)],
        gameday_weather=[weather(day, temperature_2m_max=25.0) for day in days],
        forecast_targets=[target(1)],
    )
    assert learning.home_run_forecast_model(spark, input_dir).count() == 1
    assert learning.high_scoring_classifier(spark, input_dir).count() == 1
    predicted = learning.game_duration_model(spark, input_dir).first().predicted_minutes
    assert predicted == (None if len(days) == 1 else pytest.approx(170))


def test_park_effects_match_ridge_regression(spark, data_dir):
    columns = ["site_id", "home_team", "visiting_team", "home_score", "visiting_score"]
    games = run_reference_sql("totalled_games", data_dir).to_pandas()[columns].dropna()
    factors = pd.DataFrame(
        {
            "site": [*games.site_id, *games.site_id],
            "batting": [*games.home_team, *games.visiting_team],
            "fielding": [*games.visiting_team, *games.home_team],
        }
    )
    scores = np.array([*games.home_score, *games.visiting_score])
    x = pd.get_dummies(factors, columns=list(factors), dtype=float).to_numpy()
    coefficients = np.linalg.solve(
        x.T @ x + 50 * np.eye(x.shape[1]), x.T @ (scores - scores.mean())
    )
    expected = [
        [
            site,
            len(site_games),
            (site_games.home_score + site_games.visiting_score).mean(),
            2 * (scores.mean() + effect),
        ]
        for (site, site_games), effect in zip(games.groupby("site_id"), coefficients)
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(learning.park_run_effects(spark, data_dir)), expected, 1e-4
    )


def test_duration_model_beats_mean_baseline_on_held_out_season(
    spark, sample_dir, out_dir
):
    games = played_games(sample_dir).dropna(subset="game_time_minutes")
    is_test = games.season == games.season.max()
    baseline_errors = (
        games[is_test].game_time_minutes - games[~is_test].game_time_minutes.mean()
    ).abs()
    predictions = learning.game_duration_model(spark, sample_dir, out_dir).toPandas()
    model_mae = (
        (predictions.actual_minutes - predictions.predicted_minutes)
        .abs()
        .mean(skipna=False)
    )

    assert sorted(predictions.game_id) == sorted(games[is_test].game_id)
    assert model_mae < 0.9 * baseline_errors.mean()
    expected = {
        "test_games": len(predictions),
        "model_error": model_mae,
        "average_error": baseline_errors.mean(),
    }
    assert read_published(out_dir, "reports/duration_model") == [
        pytest.approx(expected)
    ]


def test_duration_model_does_not_leak_test_labels(spark, tmp_path):
    def predict_durations(test_minutes):
        days = ["2022-07-01", "2023-07-01", "2023-07-02", "2024-07-01", "2024-07-02"]
        minutes = [150, 160, 190, test_minutes, test_minutes]
        input_dir = write_tables(
            tmp_path / str(test_minutes),
            gamestats=[
                game(n, days[n], game_time_minutes=minutes[n]) for n in range(5)
            ],
            gameday_weather=[weather(day, None, None, None) for day in days],
        )
        return collect_sorted_rows(
            learning.game_duration_model(spark, input_dir),
            "game_id",
            "predicted_minutes",
        )

    short_game_predictions = predict_durations(100)
    assert [game_id for game_id, _ in short_game_predictions] == [3, 4]
    np.testing.assert_allclose(short_game_predictions, predict_durations(400))


def test_regime_clusters_are_compact_stable_and_ordered_by_temperature(
    spark, data_dir, out_dir
):
    days = learning.weather_regimes(spark, data_dir, out_dir).toPandas()
    reference_days = run_reference_sql("weather_days", data_dir).to_pandas()[
        ["temp_f", "wind_mph", "bearing"]
    ]
    angle = np.radians(days.bearing)
    points = np.column_stack(
        [days.temp_f, days.wind_mph * np.sin(angle), days.wind_mph * np.cos(angle)]
    )
    centroids = np.array(
        [points[days.regime == regime].mean(axis=0) for regime in range(1, 9)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert len(days) == len(reference_days.dropna())
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) + 1 == days.regime).mean() >= 0.97
    within_cluster_squares = squared_distances[np.arange(len(days)), days.regime - 1]
    assert (
        within_cluster_squares.sum()
        <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    saved_regimes = np.array(
        collect_sorted_rows(Workspace(spark, out_dir).table("weather_regimes").read())
    )
    np.testing.assert_allclose(saved_regimes[:, 1:4], centroids, atol=1e-9)
    assert list(saved_regimes[:, 4]) == list(days.regime.value_counts().sort_index())


@pytest.mark.parametrize("distinct", [1, 3, 8, 9])
def test_regimes_handle_few_distinct_points(spark, tmp_path, distinct):
    """Bearings 0 and 360 map to the same point, and nearly all days share a single point."""
    temps_c = [20.0] * 300 + [20 + step / 10 for step in range(distinct)]
    rows = [
        weather(str(date(2020, 1, 1) + timedelta(n)), temp_c, bearing=360 * (n % 2))
        for n, temp_c in enumerate(temps_c)
    ]
    days = learning.weather_regimes(spark, write_tables(tmp_path, gameday_weather=rows))
    points = collect_sorted_rows(days.select("temp_f", "regime").distinct())
    assert len(points) == distinct
    assert {regime for _, regime in points} == set(range(1, min(distinct, 8) + 1))


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    readings = run_reference_sql("readings", data_dir).to_pandas()
    measure_names = {
        "temperature_c": "temperature",
        "humidity": "relativeHumidity",
        "wind_kmh": "windSpeed",
    }
    unpivoted = (
        readings.rename(columns=measure_names)
        .melt("station_id", list(measure_names.values()))
        .dropna()
    )
    groups = {
        key: np.sort(group)
        for key, group in unpivoted.groupby(["station_id", "variable"]).value
    }
    estimates = live.reading_percentiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for station, measure, count, *percentiles in estimates:
        sorted_values = groups[station, measure]
        assert count == len(sorted_values)
        for quantile, value in zip((0.05, 0.5, 0.95), percentiles):
            ranks = np.flatnonzero(sorted_values == value) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.01 * count + 1


def test_column_profile_has_exact_null_counts_and_approx_distinct_counts(
    spark, data_dir
):
    games = Inputs(spark, data_dir).games().toArrow().to_pandas()
    profile = (
        profiles.game_column_profile_approx(spark, data_dir)
        .orderBy("position")
        .collect()
    )
    assert [row.column_name for row in profile] == list(games)
    for name, _, null_count, non_null_count, approx_distinct in profile:
        exact_distinct = games[name].nunique()
        assert (null_count, non_null_count) == (
            games[name].isna().sum(),
            games[name].count(),
        )
        assert abs(approx_distinct - exact_distinct) <= (
            max(0.05 * exact_distinct, 2) if exact_distinct else 0
        )


def test_estimates_are_bounded_by_exact_counts_at_narrower_and_wider_tolerances(
    spark, data_dir, out_dir, tmp_path
):
    pairs = run_reference_sql("pairs", data_dir).to_pandas()
    targets = run_reference_sql("complete_targets", data_dir).to_pylist()
    result = similarity.similar_games_estimate(spark, data_dir, out_dir)
    estimates = {target_id: metrics for target_id, *metrics in result.collect()}
    assert len(estimates) == len(targets)
    for target_row in targets:
        diffs = np.abs(
            [
                pairs.temp_f - target_row["high_temperature_f"],
                pairs.wind_mph - target_row["wind_speed_mph"],
                (pairs.bearing - target_row["wind_direction_degrees"] + 180) % 360
                - 180,
            ]
        ).T
        narrow_mask, exact_mask, wide_mask = (
            (diffs <= tolerance).all(1)
            for tolerance in [(4, 4, 17), (5, 5, 22), (6, 6, 27)]
        )
        count, *means = estimates[target_row["target_id"]]
        assert narrow_mask.sum() <= count <= wide_mask.sum()
        for mean, values in zip(
            means, (pairs.total_runs[exact_mask], pairs.game_time_minutes[exact_mask])
        ):
            assert count or mean is None
            assert values.count() < 50 or mean == pytest.approx(values.mean(), rel=0.1)

    targets_only_dir = write_tables(tmp_path / "targets", forecast_targets=targets)
    rerun_result = similarity.similar_games_estimate(
        spark, targets_only_dir, out_dir, reuse_summary=True
    )
    assert collect_sorted_rows(rerun_result) == collect_sorted_rows(result)


@pytest.mark.parametrize(
    "limit, steps, job",
    [
        ("effects.MAX_ITERATIONS", 2, learning.park_run_effects),
        ("regimes.MAX_PASSES", 0, learning.weather_regimes),
    ],
)
def test_fit_raises_when_not_converged(
    spark, awkward_dir, monkeypatch, limit, steps, job
):
    monkeypatch.setattr(f"parkcast.models.{limit}", steps)
    with pytest.raises(ConvergenceError):
        job(spark, awkward_dir)
