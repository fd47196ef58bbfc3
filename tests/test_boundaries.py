"""Tests for each job's boundary conditions against hand-computed results."""

from datetime import date, datetime

import pytest

from parkcast.plans import (
    analysis,
    baselines,
    forecasts,
    history,
    learning,
    live,
    similarity,
)
from tests import support
from tests.support import (
    archive_response,
    game,
    observation,
    park,
    period,
    refresh,
    collect_sorted_rows,
    target,
    weather,
    write_tables,
)


def test_backfill_ranges_merge_dates_up_to_seven_days_apart(spark, tmp_path):
    games = [game(n, f"2024-07-{day:02}") for n, day in enumerate([1, 1, 8, 16, 20])]
    weather_rows = [weather("2024-07-08", bearing=None), weather("2024-07-20")]
    data_dir = write_tables(tmp_path, gamestats=games, gameday_weather=weather_rows)
    assert collect_sorted_rows(history.weather_backfill_ranges(spark, data_dir)) == [
        (1, date(2024, 7, 1), date(2024, 7, 8), 2, 3),
        (1, date(2024, 7, 16), date(2024, 7, 16), 1, 1),
    ]


def test_rolling_baseline_has_29_day_lookback(spark, tmp_path):
    games = [
        game(1, "2024-07-01", 2),
        game(2, "2024-07-30", 4),
        game(3, "2024-07-31", 10),
    ]
    baseline_df = baselines.rolling_game_baseline(
        spark, write_tables(tmp_path, gamestats=games)
    )
    assert collect_sorted_rows(baseline_df, "runs", "games") == [(2, 1), (3, 2), (7, 2)]


def test_observation_is_fresh_for_exactly_two_hours(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ballparks=[park(1, "S1", "S2")],
        station_observations=[
            observation(1, "2025-07-01T10:00:00Z", "S1", temperature=1.0),
            observation(2, "2025-07-01T11:00:00Z", "S2", temperature=2.0),
        ],
        forecast_refreshes=[
            refresh(n, f"2025-07-01 {fetch_time}")
            for n, fetch_time in enumerate(["12:00", "12:00:01", "13:01"])
        ],
    )
    stations_df = live.station_fallback(spark, data_dir)
    assert collect_sorted_rows(stations_df, "refresh_id", "station_id") == [
        (0, "S1"),
        (1, "S2"),
        (2, None),
    ]


def test_adaptive_search_stops_at_thirty_matched_games(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        gamestats=[*(game(n, "2024-07-01") for n in range(29)), game(29, "2024-07-02")],
        gameday_weather=[weather("2024-07-01"), weather("2024-07-02", celsius=25.0)],
        forecast_targets=[target(1), target(2, high=72), target(3, high=43)],
    )
    result_df = similarity.adaptive_tolerance_search(spark, data_dir)
    assert collect_sorted_rows(
        result_df, "target_id", "last_round", "reached", "games"
    ) == [
        (1, 2, True, 30),
        (2, 0, True, 30),
        (3, 10, False, 29),
    ]


def test_rain_windows_require_rounded_probability_above_sixty_percent(spark, tmp_path):
    probabilities = [60.5, 60.51, 90, None, 61]
    hours = [
        {"probabilityOfPrecipitation": {"value": probability}}
        for probability in probabilities
    ]
    data_dir = write_tables(
        tmp_path, forecast_refreshes=[refresh(1, "2025-07-01", hours=hours)]
    )
    windows_df = forecasts.rain_windows(spark, data_dir)
    assert collect_sorted_rows(
        windows_df, "first_position", "hours", "peak_chance"
    ) == [(2, 2, 90), (5, 1, 61)]


def test_archive_version_is_created_only_when_a_measure_changes(spark, tmp_path):
    responses = [
        archive_response(
            n, f"2025-08-0{day}", ["2025-07-01"], temperature_2m_mean=[mean]
        )
        for n, (day, mean) in enumerate(
            [(1, 5.0), (2, 5.0), (3, 9.0), (3, None), (4, 5.0)]
        )
    ]
    data_dir = write_tables(tmp_path, archive_responses=responses)
    versions_df = history.archive_revision_history(spark, data_dir)
    assert collect_sorted_rows(
        versions_df, "version", "temperature_2m_mean", "valid_to"
    ) == [
        (1, 5, datetime(2025, 8, 3)),
        (2, None, datetime(2025, 8, 4)),
        (3, 5, None),
    ]


def test_quartiles_are_not_interpolated(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        gamestats=[
            game(n, "2024-07-01", runs) for n, runs in enumerate([1, 3, 5, 7, None])
        ],
        gameday_weather=[weather("2024-07-01")] * 2,
        forecast_targets=[target(1)],
    )
    [spread] = collect_sorted_rows(similarity.similar_games_spread(spark, data_dir))
    assert spread == (1, 4, 4, pytest.approx((20 / 3) ** 0.5 / 2), 1, 1, 3, 5, 7)


def test_revisions_compare_consecutive_forecasts(spark, tmp_path):
    refreshes = [
        refresh(9 - n, f"2025-07-01 0{n}:00", [period("2025-07-03T03:00:00Z", high)])
        for n, high in enumerate([70, 70, 75, 72])
    ]
    data_dir = write_tables(tmp_path, ballparks=[park(1)], forecast_refreshes=refreshes)
    revisions_df = forecasts.forecast_revisions(spark, data_dir)
    assert collect_sorted_rows(revisions_df) == [(1, date(2025, 7, 2), 4, 70, 72, 2, 5)]


def test_site_calibration_requires_twenty_days(spark, tmp_path):
    weather_rows = [
        weather(
            f"2024-07-{day:02}",
            5.0 * day - 5,
            site_id=site_id,
            temperature_2m_max=5.0 * day,
        )
        for site_id, num_days in ((1, 20), (2, 19))
        for day in range(1, num_days + 1)
    ]
    targets = [target(site_id, high=80, site_id=site_id) for site_id in (1, 2)]
    data_dir = write_tables(
        tmp_path, gameday_weather=weather_rows, forecast_targets=targets
    )
    assert collect_sorted_rows(learning.high_to_mean_calibration(spark, data_dir)) == [
        (1, 1, "site", 20, pytest.approx(71)),
        (2, 2, "pooled", 39, pytest.approx(71)),
    ]


def test_similar_games_by_high_ignores_mean_temperature(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        gamestats=[game(1, "2024-07-01")],
        gameday_weather=[weather("2024-07-01", celsius=None, temperature_2m_max=25.0)],
        forecast_targets=[target(1, high=72), target(2, high=71)],
    )
    summaries_df = similarity.similar_games_by_high(spark, data_dir)
    assert collect_sorted_rows(summaries_df, "target_id", "matched_game_count") == [
        (1, 1),
        (2, 0),
    ]


def test_field_wind_direction_depends_on_park_orientation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        gamestats=[game(site_id, "2024-07-01", site_id=site_id) for site_id in (1, 2)],
        gameday_weather=[
            weather("2024-07-01", site_id=site_id) for site_id in (1, 1, 2)
        ],
        park_orientations=[{"site_id": 1, "center_field_bearing": 211.2}],
    )
    assert [
        row[:5]
        for row in collect_sorted_rows(
            analysis.field_wind_by_orientation(spark, data_dir)
        )
    ] == [
        (1, "In from Center", 211.2, True, 1),
        (2, "Out to Dead Center Field", 22.5, False, 1),
    ]


def test_station_backfill_fills_only_missing_archive_values(spark, tmp_path):
    wind_readings = [(1, 350.0), (1, 10.0), (2, 90.0), (2, 270.0)]
    data_dir = write_tables(
        tmp_path,
        ballparks=[park(1, "S1")],
        gamestats=[game(1, "2025-07-01"), game(2, "2025-07-02")],
        gameday_weather=[weather("2025-07-01", bearing=None)],
        station_observations=[
            observation(
                n, f"2025-07-0{day}T1{n}:00:00Z", windSpeed=8.0, windDirection=bearing
            )
            for n, (day, bearing) in enumerate(wind_readings)
        ],
    )
    assert [
        row[-4:]
        for row in collect_sorted_rows(
            history.station_weather_backfill(spark, data_dir)
        )
    ] == [
        (16.1, "archive", 0, "station"),
        (8.0, "station", None, "missing"),
    ]


def test_ledger_uses_latest_forecast_as_of_end_of_local_day(spark, tmp_path):
    def make_log_line(day):
        key_fields = {
            "date": day,
            "game_number": 0,
            "home_team": "T",
            "park_id": "PRK01",
        }
        return support.make_game_log_line(
            **key_fields, home_score=6, visiting_score=0, game_time_minutes=169
        )

    def make_target(target_id, generated_at):
        generated_at = datetime.fromisoformat(f"2025-07-{generated_at}")
        return target(
            target_id,
            generated_at=generated_at,
            forecast_date="2025-07-01T12:00:00-05:00",
        )

    data_dir = write_tables(
        tmp_path,
        ballparks=[park(1)],
        gamestats=[game(1, "2024-07-01", 9), game(2, "2024-07-02", 3)],
        gameday_weather=[weather("2024-07-01")],
        gamelog_lines=support.make_line_rows(
            "a.txt", [make_log_line("2025/07/01"), make_log_line("2025/07/02")]
        ),
        forecast_targets=[
            make_target(1, "01 10:00"),
            make_target(2, "02 04:59"),
            make_target(3, "02 05:00"),
        ],
    )
    assert collect_sorted_rows(
        similarity.game_prediction_ledger(spark, data_dir), "target_id", "verdict"
    ) == [
        *[(None, "no_forecast")] * 3,
        *((2, verdict) for verdict in ("right", "unscored", "wrong")),
    ]
