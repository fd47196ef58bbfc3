"""Test which data is published and which is rejected. The malformed bodies are synthetic."""

import json
from pathlib import Path

import pytest

from parkcast.errors import InputError
from parkcast.files import Folder
from parkcast.plans import dashboard, forecasts, ingest, live, quality, similarity
from parkcast.plans.steps import feeds
from parkcast.plans.steps.weather import archive_unnest
from parkcast.sinks import releases
from parkcast.sinks.workspace import Workspace
from tests import support
from tests.support import (
    append_parquet_file,
    observation,
    period,
    refresh,
    collect_sorted_rows,
    write_tables,
)


def test_all_feeds_reject_json_with_trailing_content(spark, tmp_path):
    def make_suffixed_rows(row: dict, id_column: str, *body_columns: str) -> list[dict]:
        suffixes = [
            " \n",
            "}",
            "}<html>502</html>",
            ',"x":1',
            "]",
            ",{}",
            "],[1",
            "]]}",
            ']],"x":[[1',
        ]
        suffixes += ["]}", '],"x":[1', ',{"end":true}]}']
        nested_bodies = {
            column: row[column][:-1] + ', "shape": [[1, 2]]}' for column in body_columns
        }
        return [
            row
            | {id_column: row_id}
            | {column: body + suffix for column, body in nested_bodies.items()}
            for row_id, suffix in enumerate(suffixes)
        ]

    reading = observation(0, "2025-07-01T10:00:00Z")
    forecast = refresh(0, "2025-07-01", [period(None)])
    response = support.archive_response(0, "2025-07-01", ["2025-06-01"])
    input_dir = write_tables(
        tmp_path,
        station_observations=make_suffixed_rows(reading, "observation_id", "body"),
        forecast_refreshes=make_suffixed_rows(
            forecast, "refresh_id", "forecast_body", "hourly_body"
        ),
        archive_responses=make_suffixed_rows(response, "response_id", "body"),
    )
    for job in (live.observation_readings, forecasts.forecast_periods, archive_unnest):
        assert job(spark, input_dir).count() == 1
    health = quality.feed_health(spark, input_dir)
    assert (
        collect_sorted_rows(health, "usable_bodies", "broken_bodies") == [(1, 11)] * 4
    )


@pytest.fixture
def two_parks(tmp_path) -> str:
    """Write inputs with 30 refreshes each for two parks; park 2's latest five are malformed."""
    refreshes = [
        refresh(
            100 * site + minute,
            f"2025-07-01 12:{minute:02}",
            [period(None)],
            site_id=site,
        )
        for site in (1, 2)
        for minute in range(30)
    ]
    for row in refreshes[-5:]:
        row["hourly_body"] = "<html>"
    return write_tables(
        tmp_path,
        ballparks=[support.park(1, "S1"), support.park(2, "S1"), support.park(3)],
        forecast_refreshes=refreshes,
        station_observations=[observation(1, "2025-07-01T10:00:00Z", temperature=20.0)],
        gamestats=[support.game(1, "2024-07-01")],
        gameday_weather=[support.weather("2024-07-01")],
    )


def add_late_reading(input_dir: str) -> None:
    late_reading = observation(2, "2025-07-01T11:00:00Z", temperature=10.0)
    append_parquet_file(input_dir, "station_observations", [late_reading])


def test_dashboard_parses_older_refreshes_only_as_fallback(spark, two_parks, out_dir):
    page = dashboard.dashboard_refresh(spark, two_parks, out_dir)
    assert collect_sorted_rows(page, "site_id", "refresh_id") == [(1, 129), (2, 224)]
    refreshes_table = Workspace(spark, out_dir).screened("refreshes")
    assert collect_sorted_rows(refreshes_table.read().groupBy("site_id").count()) == [
        (1, 1),
        (2, 11),
    ]
    assert refreshes_table.quarantined().count() == 5


def test_late_reading_replaces_stored_document(spark, two_parks, out_dir):
    live.weather_refresh_publish(spark, two_parks, out_dir)
    add_late_reading(two_parks)
    rerun_result = live.weather_refresh_publish(spark, two_parks, out_dir)
    assert collect_sorted_rows(rerun_result, "site_id", "temperature_f") == [
        (1, 50),
        (2, 50),
        (3, None),
    ]


def load_page_documents(out_dir: str, site_id: int) -> dict:
    """Load a park's documents as a web page would: read the fixed pointer file, then one shard."""
    pages_dir = Path(out_dir, "pages")
    manifest = json.loads((pages_dir / "current.json").read_text())
    [shard_file] = manifest["files"][str(site_id % manifest["shards"])]
    parks = list(map(json.loads, (pages_dir / shard_file).read_text().splitlines()))
    assert len(parks) < 3
    return next(park for park in parks if park["site_id"] == site_id)


def test_page_reads_latest_complete_release(spark, two_parks, out_dir, monkeypatch):
    def fail_on_pointer_write(folder, name, text):
        if name == releases.POINTER_FILE:
            raise OSError("disk went away")
        original_create_text(folder, name, text)

    dashboard.park_page_release(spark, two_parks, out_dir)
    page = load_page_documents(out_dir, 1)
    assert page["weather"]["current"]["temperatureF"] == 68
    assert page["forecast_similarity"]["results"]["matched_game_count"] == 1
    assert page["weather_averages"]["metrics"]["all_days"]["temperature"] == 68
    assert page["ball_averages"]["metrics"]["all_games"]["averages"]["runs"] == 9

    add_late_reading(two_parks)
    original_create_text = Folder.create_text
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create_text", fail_on_pointer_write)
        dashboard.park_page_release(spark, two_parks, out_dir)
    assert load_page_documents(out_dir, 1) == page
    dashboard.park_page_release(spark, two_parks, out_dir)
    assert load_page_documents(out_dir, 1)["weather"]["current"]["temperatureF"] == 50
    assert load_page_documents(out_dir, 3)["weather"] is None


@pytest.mark.parametrize(
    "job",
    [
        feeds.forecast_targets,
        similarity.forecast_to_similar_games,
        ingest.strict_ingest,
    ],
)
def test_strict_mode_fails_on_incomplete_forecast(spark, tmp_path, out_dir, job):
    input_dir = write_tables(
        tmp_path,
        ballparks=[support.park(1)],
        gamelog_lines=support.make_line_rows("a.txt", [support.make_game_log_line()]),
        forecast_refreshes=[refresh(1, "2025-07-01", [period(None, temperature=None)])],
    )
    with pytest.raises(InputError, match="incomplete"):
        job(spark, input_dir, out_dir, strict=True)
    assert not list(Path(out_dir).rglob("_COMMITTED"))


def test_one_malformed_record_rejects_entire_log_file(spark, tmp_path, out_dir):
    input_dir = write_tables(
        tmp_path, game_dates=[{"site_id": 1, "line_no": 1, "date": ""}]
    )
    with pytest.raises(InputError, match="no game log files"):
        ingest.strict_ingest(spark, input_dir, out_dir)
    (tmp_path / "gamelogs").mkdir()
    second_records = {
        "a": "x,y",
        "b": support.make_game_log_line(162),
        "c": '1,"two\nlines"',
    }
    for name, record in second_records.items():
        (tmp_path / "gamelogs" / f"{name}.txt").write_text(f"{name},0\n\n{record}\n")
    ingest_report = ingest.strict_ingest(spark, input_dir, out_dir)
    assert collect_sorted_rows(ingest_report.drop("kind", "unit")) == [
        ("accepted", 2, 0, None, 2),
        ("long_record", 2, 1, 3, 0),
        ("no_dates", 0, 0, None, 0),
        ("open_quote", 3, 2, 3, 0),
    ]
    files = Path(out_dir).glob("exports/game_logs/*/rows/*.csv")
    exported = [
        line.split(",")[2:5] for file in files for line in file.read_text().split()[1:]
    ]
    assert sorted(exported) == [["a", "0", "NULL"], ["x", "y", "NULL"]]
