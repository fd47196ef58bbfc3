"""Tests for the analysis, forecast evaluation and audit jobs against hand-computed results."""

from datetime import date
from itertools import product

import pytest

from parkcast.plans import analysis, forecasts, quality, similarity
from tests.support import (
    archive_response,
    game,
    make_game_log_line,
    make_line_rows,
    park,
    period,
    refresh,
    collect_sorted_rows,
    target,
    weather,
    write_tables,
)


def july_date(day: int) -> str:
    return f"2024-07-{day:02}"


def write_daily_games(data_dir, days: list[tuple[dict, dict]]) -> str:
    """Write one game per day from (game, weather) overrides, duplicating every weather row."""
    return write_tables(
        data_dir,
        gamestats=[
            game(n, july_date(n), **game_fields)
            for n, (game_fields, _) in enumerate(days, 1)
        ],
        gameday_weather=[
            weather(july_date(n), **weather_fields)
            for n, (_, weather_fields) in enumerate(days, 1)
        ]
        * 2,
    )


def test_lead_days_use_park_timezone(spark, tmp_path):
    def make_forecast(refresh_id: int, hour: int, high: int) -> dict:
        periods = [
            period("2025-07-01T01:00:00-05:00", 40, daytime=False),
            period("2025-07-01T06:00:00-05:00", high),
            period("2025-07-01T12:00:00-05:00", 99),
            period("2025-07-02T06:00:00-05:00", 99),
        ]
        return refresh(refresh_id, f"2025-07-01 0{hour}:00", periods)

    data_dir = write_tables(
        tmp_path,
        ballparks=[park(1)],
        forecast_refreshes=[
            make_forecast(1, 3, 73),
            make_forecast(2, 4, 62),
            make_forecast(3, 5, 68),
        ],
        archive_responses=[
            archive_response(1, "2025-08-01", ["2025-07-01"], temperature_2m_max=[20.0])
        ],
    )
    assert collect_sorted_rows(forecasts.forecast_accuracy(spark, data_dir)) == [
        (1, 0, 1, 68, 68, 0, 1),
        (1, 1, 2, 67.5, 68, 5.5, 1),
    ]


def test_tolerance_sweep_bounds_are_inclusive(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        gamestats=[game(1, july_date(1))],
        gameday_weather=[weather(july_date(1), bearing=350)] * 2,
        forecast_targets=[
            target(1, high=73, speed=13, bearing=12),
            target(2, high=None),
        ],
    )
    assert collect_sorted_rows(similarity.tolerance_sweep(spark, data_dir)) == [
        (
            1,
            degrees,
            mph,
            angle,
            1,
            *((1, 2) if degrees >= 5 and angle >= 22 else (0, 0)),
        )
        for degrees, mph, angle in product((3, 5, 10), (3, 5, 10), (11, 22, 45))
    ]


def test_backtest_predicts_from_prior_days_only(spark, tmp_path):
    scores = [
        ("2023-07-01", 2),
        ("2023-07-02", 10),
        (july_date(1), 4),
        (july_date(1), 8),
        ("2024-08-01", 5),
    ]
    data_dir = write_tables(
        tmp_path,
        gamestats=[game(n, day, runs) for n, (day, runs) in enumerate(scores)],
        gameday_weather=[
            weather(day, 30.0 if runs == 10 else 20.0) for day, runs in scores
        ],
    )
    # Only the doubleheader has both predictions: 2 runs by weather and 6 by month.
    assert collect_sorted_rows(similarity.similarity_backtest(spark, data_dir)) == [
        (1, 5, 2, 4, 2)
    ]


def test_backtest_counts_duplicates_and_excludes_incomplete_games(spark, tmp_path):
    first_day = [
        game(1, "2024-07-01", 2),
        game(1, "2024-07-01", 2),
        game(2, "2024-07-01", 8),
    ]
    second_day = [
        game(3, "2024-07-02", 1),
        game(4, "2024-07-02", 9),
        game(5, "2024-07-02", None),
    ]
    incomplete_games = [
        game(6, None),
        game(7, "2024-07-01", site_id=None),
        game(8, "2024-07-03"),
    ]
    weather_rows = [
        weather("2024-07-01"),
        weather("2024-07-02"),
        weather("2024-07-03", bearing=None),
    ]
    games = [*first_day, *second_day, *incomplete_games]
    data_dir = write_tables(
        tmp_path / "odd", gamestats=games, gameday_weather=weather_rows * 2
    )
    assert collect_sorted_rows(similarity.similarity_backtest(spark, data_dir)) == [
        (1, 5, 2, 4, 4)
    ]
    assert (
        collect_sorted_rows(
            similarity.similarity_backtest(spark, write_tables(tmp_path / "empty"))
        )
        == []
    )


def test_first_field_sector_wraps_around_north(spark, tmp_path):
    cases = [(11, 2), (12, 5), (349, 6), (348, 8), (None, 10)]
    data_dir = write_daily_games(
        tmp_path, [({"runs": runs}, {"bearing": bearing}) for bearing, runs in cases]
    )
    assert collect_sorted_rows(
        analysis.outcomes_by_field_wind(spark, data_dir), "field_wind", "games", "runs"
    ) == [
        ("In from Center", 1, 5),
        ("In from Left Center Field", 2, 4),
        ("In from Left Field", 1, 8),
    ]


def test_average_attendance_includes_zeros_and_ignores_nulls(spark, tmp_path):
    cases = [(0, 0), (0, 100), (0, None), (4, None), (None, None)]
    days = [
        ({"attendance": attendance}, {"weather_code": code})
        for code, attendance in cases
    ]
    assert collect_sorted_rows(
        analysis.outcomes_by_condition(spark, write_daily_games(tmp_path, days))
    ) == [
        ("Clear sky", 3, 9, 170, 50),
        ("Unknown", 2, 9, 170, None),
    ]


def test_single_subzero_game_produces_sixteen_cube_cells(spark, tmp_path):
    data_dir = write_daily_games(
        tmp_path, [({"day_night": "n"}, {"celsius": -20.0, "precipitation_sum": 0})]
    )
    cells = product(("-10", "all"), ("10", "all"), ("dry", "all"), ("N", "all"))
    expected = sorted((*cell, 1, 9, 1, 170) for cell in cells)
    assert (
        collect_sorted_rows(analysis.outcomes_weather_cube(spark, data_dir)) == expected
    )


def test_correlation_requires_three_games_and_nonzero_variance(spark, tmp_path):
    cases = [(1, 10.0, 0.0), (3, 20.0, 4.0), (2, 30.0, None)]
    days = [
        ({"runs": runs}, {"celsius": temp_c, "precipitation_sum": rain_mm})
        for runs, temp_c, rain_mm in cases
    ]
    rows = collect_sorted_rows(
        analysis.weather_outcome_correlation(spark, write_daily_games(tmp_path, days))
    )
    assert len(rows) == 9
    assert [row for row in rows if row[2] == "runs" or row[4] is not None] == [
        (1, "precipitation_sum", "runs", 2, None),
        (1, "temp_f", "runs", 3, pytest.approx(0.5)),
        (1, "wind_mph", "runs", 3, None),
    ]


def test_year_over_year_change_is_null_after_missing_season(spark, tmp_path):
    seasons = [(2021, 2), (2022, 5), (2024, 9)]
    data_dir = write_tables(
        tmp_path,
        gamestats=[game(year, f"{year}-07-01", runs) for year, runs in seasons],
        gameday_weather=[weather("2022-07-01")] * 2,
    )
    assert collect_sorted_rows(analysis.season_trends(spark, data_dir)) == [
        (1, 2021, 1, 2, 170, None, None, None),
        (1, 2022, 1, 5, 170, 68, 3, 0),
        (1, 2024, 1, 9, 170, None, None, None),
    ]


def test_groups_extra_innings_and_skips_malformed_line_scores(spark, tmp_path):
    line_scores = [("(12)0000000012", "0x"), ("1X", None)]
    days = [
        ({"visiting_line_score": away, "home_line_score": home}, {})
        for away, home in line_scores
    ]
    assert collect_sorted_rows(
        analysis.inning_runs_by_wind(spark, write_daily_games(tmp_path, days))
    ) == [
        ("out", 1, 2, 1, 12),
        *(("out", inning, 1, 0, 0) for inning in range(2, 10)),
        ("out", 10, 2, 2, 3),
    ]


def test_mild_band_spans_55_to_84_degrees_and_starters_are_deduplicated(
    spark, tmp_path
):
    starter_cols = [
        *(f"home_starting_player_{n}_id" for n in (1, 2)),
        "visiting_starting_pitcher_id",
    ]
    # These are 54.9, 55.0, 84.0 and 84.2 degrees Fahrenheit.
    days = [
        (dict.fromkeys(starter_cols, "p"), {"celsius": temp_c})
        for temp_c in (12.7, 12.8, 28.9, 29.0)
    ]
    starts_by_band = {"cold": 1, "hot": 1, "mild": 2}
    assert collect_sorted_rows(
        analysis.starter_weather_splits(spark, write_daily_games(tmp_path, days))
    ) == [
        *(
            ("p", "batter", band, count, count, 9, 0)
            for band, count in starts_by_band.items()
        ),
        *(
            ("p", "pitcher", band, count, 0, 0, 9)
            for band, count in starts_by_band.items()
        ),
    ]


def test_anomaly_detection_requires_ten_distinct_days(spark, tmp_path):
    weather_rows = [
        weather(july_date(day), 30.0 if day == 1 else 20.0, site_id=site_id)
        for site_id, num_days in ((1, 10), (2, 9))
        for day in range(1, num_days + 1)
    ]
    anomalies_df = analysis.weather_anomaly_days(
        spark, write_tables(tmp_path, gameday_weather=weather_rows * 2)
    )
    assert collect_sorted_rows(anomalies_df) == [
        (
            1,
            date(2024, 7, 1),
            "temp_f",
            86,
            pytest.approx(69.8),
            pytest.approx(9 / 10**0.5),
        )
    ]


def test_prevailing_wind_breaks_ties_by_sector_order(spark, tmp_path):
    data_dir = write_daily_games(
        tmp_path, [({}, {"bearing": bearing}) for bearing in (23, 67, 22, 360, None)]
    )
    assert collect_sorted_rows(analysis.wind_rose(spark, data_dir)) == [
        (1, 7, "N", 2, 0.5, 10, True),
        (1, 7, "NE", 2, 0.5, 10, False),
    ]


def test_file_audit_field_counts_respect_csv_quoting(spark, tmp_path):
    lines = [
        make_game_log_line(),
        make_game_log_line(),
        "",
        " ",
        make_game_log_line(162),
        '"a,b",c',
    ]
    line_rows = make_line_rows("a.txt", lines) + make_line_rows("b.txt", lines[:1])
    audit_df = quality.gamelog_file_audit(
        spark, write_tables(tmp_path, gamelog_lines=line_rows)
    )
    assert collect_sorted_rows(audit_df) == [
        ("a.txt", 6, 1, 2, 2, 1, 319, 1),
        ("b.txt", 1, 0, 1, 0, 0, 0, 0),
    ]


def test_each_invalid_game_violates_only_the_expected_rule(spark, tmp_path):
    games = [
        game(1, july_date(1), 12, home_line_score="(11)1x"),
        game(2, july_date(1)),
        game(3, None),
        game(4, july_date(4), 0),
        game(5, july_date(5), None, home_line_score="1"),
        game(6, july_date(6), home_line_score="8x", visiting_line_score="1"),
        game(7, july_date(7), home_line_score=""),
        game(8, july_date(8), site_id=None),
    ]
    rules = [
        "repeat",
        "no_date",
        "home_runs",
        "no_outcome",
        "line_sum",
        "line_form",
        "no_site",
    ]
    violations_df = quality.game_record_checks(
        spark, write_tables(tmp_path, gamestats=games)
    )
    assert collect_sorted_rows(violations_df, "game_id", "rule") == list(
        enumerate(rules, 2)
    )


def test_join_coverage_reports_unmatched_games_and_fan_out(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        gamestats=[
            game(n, day)
            for n, day in enumerate([july_date(1), july_date(1), july_date(2), None])
        ],
        gameday_weather=[weather(july_date(1)), weather(july_date(3))] * 2
        + [weather(july_date(1), site_id=2)],
    )
    assert collect_sorted_rows(quality.join_coverage_audit(spark, data_dir)) == [
        (1, 4, 4, 1, 2, 1, 1, 4, 2),
        (2, 0, 1, 0, 0, 0, 1, 0, 0),
    ]


def test_reconciliation_deduplicates_log_lines_but_not_schedule_lines(spark, tmp_path):
    key_fields = {"game_number": 0, "home_team": "T", "park_id": "PRK01"}
    log_lines = [
        make_game_log_line(date=f"2025/07/0{day}", **key_fields) for day in (1, 1, 2, 3)
    ]
    scheduled_dates = [
        " 2025-7-1 ",
        "2025/07/02",
        "2025/07/02",
        "2025/07/04",
        "2025/02/30",
    ]
    data_dir = write_tables(
        tmp_path,
        ballparks=[park(1)],
        gamelog_lines=make_line_rows("a.txt", log_lines),
        game_dates=[
            {"site_id": 1, "line_no": n, "date": day}
            for n, day in enumerate(scheduled_dates, 1)
        ],
    )
    assert collect_sorted_rows(quality.schedule_reconciliation(spark, data_dir)) == [
        (1, date(2025, 7, 2), 1, 2, "count_differs"),
        (1, date(2025, 7, 3), 1, 0, "not_scheduled"),
        (1, date(2025, 7, 4), 0, 1, "not_logged"),
    ]
