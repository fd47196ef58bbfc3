"""Tests for the jobs that build and maintain the historical tables."""

from pathlib import Path

import pytest

from parkcast.errors import InputError
from parkcast.operators import documents
from parkcast.plans import baselines, history, season, similarity
from parkcast.schemas import GAME_LOG_FIELDS
from parkcast.sinks.workspace import Workspace
from tests import awkward_data, support
from tests.support import (
    append_parquet_file,
    archive_response,
    assert_matches_sql,
    read_published,
    collect_sorted_rows,
    write_tables,
)


def schedule(*dates):
    return [
        {"site_id": 1, "line_no": line_no, "date": date_str}
        for line_no, date_str in enumerate(dates)
    ]


def commits(out_dir) -> list[Path]:
    return sorted(Path(out_dir).rglob("_COMMITTED"))


@pytest.mark.parametrize(
    "job", [history.gameday_weather_build, history.archive_request_spans]
)
def test_schedule_without_dates_raises(spark, tmp_path, job):
    with pytest.raises(InputError, match="no dates"):
        job(spark, write_tables(tmp_path, game_dates=schedule(None, "")))


def test_weather_build_quarantines_invalid_records(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        game_dates=schedule("2025/07/01", "2025/07/01", "2025/7/1", None),
        archive_responses=[
            archive_response(1, "2025-08-01", ["2025-07-01"] * 2, rain_sum=[5.0, None]),
            archive_response(2, "2025-08-02", ["2025-07-01"], rain_sum=[]),
        ],
    )
    weather_df = history.gameday_weather_build(spark, data_dir, out_dir)
    workspace = Workspace(spark, out_dir)
    assert collect_sorted_rows(weather_df, "line_no", "rain_sum") == [
        (0, None),
        (1, None),
    ]
    assert collect_sorted_rows(
        workspace.screened("archive_responses").quarantined(), "response_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        workspace.screened("schedule_weather").quarantined(), "date"
    ) == [("2025/7/1",)]
    assert read_published(out_dir, "reports/gameday_weather") == [{"rows_written": 2}]


@pytest.mark.parametrize(
    "day, rain, message",
    [
        ("2025-07-01", [], "short or absent array"),
        ("2025-07-02", [0.0], "no weather for the date"),
    ],
)
def test_strict_weather_build_fails_before_export(
    spark, tmp_path, out_dir, day, rain, message
):
    responses = [archive_response(1, "2025-08-01", [day], rain_sum=rain)]
    data_dir = write_tables(
        tmp_path, game_dates=schedule("2025/07/01"), archive_responses=responses
    )
    with pytest.raises(InputError, match=message):
        history.gameday_weather_build(spark, data_dir, out_dir, strict=True)
    assert not Path(out_dir, "exports").exists()


def test_season_pipeline_resumes_after_failure(
    spark, awkward_dir, out_dir, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("disk went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(documents, "game_baseline", raise_os_error)
        history.season_to_baselines(spark, awkward_dir, out_dir)
    existing_commits = commits(out_dir)

    resumed_df = history.season_to_baselines(spark, awkward_dir, out_dir)
    assert [
        path.parts[-3] for path in commits(out_dir) if path not in existing_commits
    ] == ["game_baseline"]
    assert_matches_sql(resumed_df, "season_to_baselines", awkward_dir)
    assert collect_sorted_rows(
        history.season_to_baselines(spark, awkward_dir, out_dir)
    ) == collect_sorted_rows(resumed_df)


@pytest.mark.parametrize(
    "job, table",
    [(history.games_upsert, "games"), (history.weather_upsert, "daily_weather")],
)
def test_upsert_is_idempotent(spark, awkward_dir, out_dir, job, table):
    target_table = Workspace(spark, out_dir).table(table)
    job(spark, awkward_dir, out_dir)
    first_run_rows = collect_sorted_rows(target_table.read().drop("action"))
    rerun_df = job(spark, awkward_dir, out_dir)
    assert collect_sorted_rows(target_table.read().drop("action")) == first_run_rows
    assert rerun_df.filter("action = 'inserted'").isEmpty()


def test_games_upsert_stores_all_columns_and_quarantines_invalid_rows(
    spark, awkward_dir, out_dir
):
    history.games_upsert(spark, awkward_dir, out_dir)
    workspace = Workspace(spark, out_dir)
    assert workspace.table("games").read().dtypes[2:-1] == list(GAME_LOG_FIELDS.items())
    null_key_game_ids = [
        (game["game_id"],)
        for game in awkward_data.tables()["gamestats"]
        if None in (game["date"], game["game_number"], game["home_team"])
    ]
    assert collect_sorted_rows(
        workspace.screened("loaded_games").quarantined(), "game_id"
    ) == sorted(null_key_game_ids)
    reasons_df = (
        workspace.screened("incoming_games").quarantined().select("problem").distinct()
    )
    assert collect_sorted_rows(reasons_df) == [
        ("incomplete key",),
        ("too many fields",),
    ]


def test_incremental_baselines_require_only_new_seasons(
    spark, awkward_dir, tmp_path, out_dir
):
    games = [game for game in awkward_data.tables()["gamestats"] if game["date"]]
    initial_dir = write_tables(
        tmp_path / "early", gamestats=[g for g in games if g["date"].year <= 2021]
    )
    incremental_dir = write_tables(
        tmp_path / "late", gamestats=[g for g in games if g["date"].year > 2021]
    )

    baselines.game_baseline_incremental(spark, initial_dir, out_dir)
    for data_dir in (incremental_dir, incremental_dir, awkward_dir):
        result_df = baselines.game_baseline_incremental(
            spark, data_dir, out_dir, seasons_per_commit=1
        )
        assert_matches_sql(result_df, "game_baseline_incremental", awkward_dir)


def test_incremental_baselines_include_late_arriving_games_and_new_parks(
    spark, tmp_path, out_dir
):
    initial_games = [support.game(1, "2023-07-01", 4), support.game(2, "2024-07-01", 8)]
    data_dir = write_tables(tmp_path, gamestats=initial_games)
    baselines.game_baseline_incremental(spark, data_dir, out_dir)
    late_games = [
        support.game(3, "2023-07-09", 12),
        support.game(4, "2020-05-01", 3, site_id=2),
    ]
    append_parquet_file(tmp_path, "gamestats", late_games)
    for _ in range(2):
        result_df = baselines.game_baseline_incremental(spark, data_dir, out_dir)
        assert collect_sorted_rows(
            result_df, "site_id", "season", "game_count", "runs"
        ) == [
            (1, 2023, 2, 8),
            (1, 2024, 3, 8),
            (2, 2020, 1, 3),
        ]


def make_score_log_line(game_date: str, runs: int) -> str:
    key = {
        "date": game_date,
        "game_number": 0,
        "home_team": "HOME1",
        "park_id": "PRK01",
    }
    return support.make_game_log_line(**key, home_score=runs, visiting_score=0)


def test_rerun_with_corrected_inputs_does_not_reuse_stale_state(
    spark, tmp_path, out_dir
):
    lines = support.make_line_rows("a.txt", [make_score_log_line("2025/07/01", 4)])
    data_dir = write_tables(tmp_path, ballparks=[support.park(1)], gamelog_lines=lines)
    with pytest.raises(InputError, match="no dates"):
        history.season_to_baselines(spark, data_dir, out_dir)
    append_parquet_file(tmp_path, "game_dates", schedule("2025/07/01"))
    append_parquet_file(
        tmp_path,
        "archive_responses",
        [archive_response(1, "2025-08-01", ["2025-07-01"])],
    )
    append_parquet_file(
        tmp_path,
        "gamelog_lines",
        support.make_line_rows("b.txt", [make_score_log_line("2025/07/02", 6)]),
    )
    result_df = history.season_to_baselines(spark, data_dir, out_dir)
    assert collect_sorted_rows(result_df, "game_count", "runs", "record_count") == [
        (2, 5, 1)
    ]


@pytest.fixture
def new_season(tmp_path) -> str:
    """Write two existing games and a 2025 game log, all with weather matching the only forecast."""
    matching_weather = {
        "temperature_2m_mean": [20.0],
        "windspeed_10m_max": [16.1],
        "wind_direction_10m_dominant": [200],
    }
    return write_tables(
        tmp_path,
        ballparks=[support.park(1)],
        gamestats=[support.game(1, "2023-07-01", 2), support.game(2, "2024-07-01", 4)],
        gameday_weather=[support.weather("2023-07-01"), support.weather("2024-07-01")],
        gamelog_lines=support.make_line_rows(
            "a.txt", [make_score_log_line("2025/07/01", 9)]
        ),
        archive_responses=[
            archive_response(1, "2025-08-01", ["2025-07-01"], **matching_weather)
        ],
        forecast_targets=[support.target(1)],
    )


def test_reports_read_upserted_tables(spark, new_season, out_dir):
    history.games_upsert(spark, new_season, out_dir)
    history.weather_upsert(spark, new_season, out_dir)
    report_df = similarity.similarity_report(spark, [out_dir, new_season], out_dir)
    assert collect_sorted_rows(report_df, "matched_game_count", "runs") == [(3, 5)]
    assert (
        read_published(out_dir, "documents/similarity")[0]["matches"][0]["date"]
        == "2025-07-01"
    )
    assert collect_sorted_rows(
        baselines.game_baseline_report(spark, out_dir), "game_count"
    ) == [(3,), (3,)]


def test_correction_rewrites_one_season_partition_and_preserves_ids(
    spark, new_season, out_dir
):
    result_columns = "matched_game_count", "new_game_count", "runs", "month_runs"
    table = Workspace(spark, out_dir).table("games")
    initial_df = season.season_to_similarity(spark, new_season, out_dir)
    assert collect_sorted_rows(initial_df, *result_columns) == [(3, 1, 5, 5)]
    ids = collect_sorted_rows(table.read(), "date", "game_id")
    assert [game_id for _, game_id in ids[:2]] == [1, 2] and ids[2][1] > 2

    append_parquet_file(
        new_season,
        "gamelog_lines",
        support.make_line_rows("a_fix.txt", [make_score_log_line("2025/07/01", 12)]),
    )
    merged_df = history.games_upsert(spark, new_season, out_dir)
    assert collect_sorted_rows(merged_df, "home_score", "action") == [
        (2, "kept"),
        (4, "kept"),
        (12, "updated"),
    ]
    written_files = Path(table.versions()[0].folder.path).rglob("*.parquet")
    assert {file.parent.name for file in written_files} == {"slice=2025"}
    assert collect_sorted_rows(table.read(), "date", "game_id") == ids
    corrected_df = season.season_to_similarity(
        spark, new_season, out_dir, reuse_history=True
    )
    assert collect_sorted_rows(corrected_df, *result_columns) == [(3, 1, 6, 6)]
