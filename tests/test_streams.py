"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import os
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from parkcast.jobs import discover_jobs
from parkcast.sinks import tables
from parkcast.sinks.tables import StoredTable
from parkcast.sinks.workspace import Workspace
from parkcast.streaming import forecasts, games, runner, stations
from parkcast.streaming.runner import TriggerConfig
from tests import awkward_data, support
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    observation,
    collect_sorted_rows,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STREAM_SOURCES = ("station_observations", "forecast_refreshes", "gamelog_lines")


def write_micro_batches(folder: Path, num_batches: int):
    """Write the static tables, then one shuffled micro-batch per stream source on each iteration."""
    rows_by_table = awkward_data.tables(seed=23)
    for name in rows_by_table.keys() - STREAM_SOURCES:
        append_parquet_file(folder, name, rows_by_table[name])
    for name in STREAM_SOURCES:
        random.Random(1).shuffle(rows_by_table[name])
    for batch_index in range(num_batches):
        for name in STREAM_SOURCES:
            append_parquet_file(
                folder, name, rows_by_table[name][batch_index::num_batches]
            )
        yield


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_batch_after_late_data_restart_and_replay(
    spark, tmp_path, out_dir, name
):
    data_dir = str(tmp_path)
    batches = write_micro_batches(tmp_path, 3)
    next(batches)
    assert_matches_sql(STREAMING_JOBS[name](spark, data_dir, out_dir), name, data_dir)

    # Without its commit log entry, Spark treats the last batch as incomplete and replays it.
    for commit_file in Path(out_dir).glob("streams/*/commits/*"):
        commit_file.unlink()
    list(batches)
    for source in STREAM_SOURCES:
        append_parquet_file(tmp_path, source, [])
        os.utime(tmp_path / f"{source}.parquet" / "part-0002.parquet", (0, 0))
    assert_matches_sql(
        STREAMING_JOBS[name](
            spark, data_dir, out_dir, TriggerConfig(files_per_batch=1)
        ),
        name,
        data_dir,
    )


@pytest.mark.parametrize(
    "name, result",
    [
        ("stream_game_baselines", "monthly_game_totals"),
        ("stream_heat_spells", "heat_spells"),
        ("stream_reading_ingest", "clean_readings"),
    ],
)
def test_recovers_from_partially_written_batch(
    spark, tmp_path, out_dir, monkeypatch, name, result
):
    data_dir = str(tmp_path)
    batches = write_micro_batches(tmp_path, 2)
    next(batches)
    STREAMING_JOBS[name](spark, data_dir, out_dir)
    next(batches)
    original_append = StoredTable.append

    def fail_on_result_table(table, *args):
        if table.folder.path.endswith(result):
            raise OSError("disk went away")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(StoredTable, "append", fail_on_result_table)
        STREAMING_JOBS[name](spark, data_dir, out_dir)
    assert_matches_sql(STREAMING_JOBS[name](spark, data_dir, out_dir), name, data_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_starts_with_empty_source_directories(spark, tmp_path, out_dir, name):
    list(write_micro_batches(tmp_path, 0))
    for source in STREAM_SOURCES:
        (tmp_path / f"{source}.parquet").mkdir()
    assert STREAMING_JOBS[name](spark, str(tmp_path), out_dir).count() == 0


def test_late_reading_retracts_next_day_alert(spark, tmp_path, out_dir):
    def make_wind_reading(reading_id, time, bearing):
        return observation(
            reading_id, f"2025-07-{time}:00Z", windSpeed=9.0, windDirection=bearing
        )

    def collect_alerts():
        wind_turns_df = stations.stream_wind_turns(spark, data_dir, out_dir)
        return [
            (f"{ts:%dT%H:%M}", wind)
            for ts, wind in collect_sorted_rows(wind_turns_df, "observed_at", "wind")
        ]

    initial_readings = [
        make_wind_reading(1, "01T23:00", 0.0),
        make_wind_reading(2, "02T00:30", 200.0),
        make_wind_reading(3, "09T01:00", 0.0),
    ]
    data_dir = write_tables(
        tmp_path,
        station_observations=[
            *initial_readings,
            make_wind_reading(4, "09T03:00", 200.0),
        ],
    )
    assert collect_alerts() == [("02T00:30", "out"), ("09T03:00", "out")]
    append_parquet_file(
        tmp_path, "station_observations", [make_wind_reading(5, "01T23:30", 200.0)]
    )
    assert collect_alerts() == [("01T23:30", "out"), ("09T03:00", "out")]


def test_late_reading_merges_two_heat_spells(spark, tmp_path, out_dir):
    def make_hot_reading(reading_id, time, celsius=35.0):
        return observation(reading_id, f"2025-07-{time}:00Z", temperature=celsius)

    def collect_spells():
        spells_df = stations.stream_heat_spells(spark, data_dir, out_dir)
        return collect_sorted_rows(spells_df, "hot_instants", "peak_feels_like_f")

    data_dir = write_tables(
        tmp_path,
        station_observations=[
            make_hot_reading(1, "01T23:00"),
            make_hot_reading(2, "02T01:00"),
        ],
    )
    assert collect_spells() == [(1, 95), (1, 95)]
    append_parquet_file(
        tmp_path,
        "station_observations",
        [make_hot_reading(3, "01T23:01"), make_hot_reading(4, "01T23:00", 40.0)],
    )
    assert collect_spells() == [(3, 104)]


def test_late_reading_extends_multi_day_heat_spell(spark, tmp_path, out_dir):
    def make_hot_reading(hour):
        timestamp = f"2025-07-0{1 + hour // 24}T{hour % 24:02}:30:00Z"
        return observation(hour, timestamp, temperature=35.0)

    def collect_spell_lengths():
        return collect_sorted_rows(
            stations.stream_heat_spells(spark, data_dir, out_dir), "hot_instants"
        )

    data_dir = write_tables(
        tmp_path,
        station_observations=[make_hot_reading(n) for n in range(150) if n != 120],
    )
    assert collect_spell_lengths() == [(29,), (120,)]
    append_parquet_file(tmp_path, "station_observations", [make_hot_reading(120)])
    assert collect_spell_lengths() == [(150,)]


@pytest.mark.parametrize(
    "name",
    [
        "reading_ingest",
        "station_hourly",
        "wind_turns",
        "heat_spells",
        "forecast_vs_observed",
    ],
)
def test_late_reading_scans_only_adjacent_date_partitions(
    spark, tmp_path, out_dir, monkeypatch, name
):
    def make_reading(day, hour):
        values = {
            "temperature": 35.0,
            "windSpeed": 9.0,
            "windDirection": 200.0 * (hour % 2),
        }
        return observation(day * 24 + hour, f"2025-07-{day:02}T{hour}:00:00Z", **values)

    def paths_spy(*args):
        scanned_paths.extend(paths := original_paths(*args))
        return paths

    history = [make_reading(day, hour) for day in range(1, 21) for hour in (10, 11)]
    data_dir = write_tables(tmp_path, station_observations=history)
    STREAMING_JOBS[f"stream_{name}"](spark, data_dir, out_dir)
    append_parquet_file(tmp_path, "station_observations", [make_reading(15, 12)])
    scanned_paths = []
    original_paths = tables._paths
    original_run_stream = runner.run_stream

    def run_stream_with_spy(*args):
        with monkeypatch.context() as patch:
            patch.setattr(tables, "_paths", paths_spy)
            original_run_stream(*args)

    for module in (stations, forecasts):
        monkeypatch.setattr(module, "run_stream", run_stream_with_spy)
    STREAMING_JOBS[f"stream_{name}"](spark, data_dir, out_dir)
    first_batch_paths = [path for path in scanned_paths if f".{name}-0." in path]
    assert first_batch_paths and all(
        re.search("slice=2025-07-1[456]$", path) for path in first_batch_paths
    )


def test_next_day_reading_marks_earlier_forecast_overtaken(spark, tmp_path, out_dir):
    refresh = support.refresh(1, "2025-07-01 23:00", [support.period(None, 68)])
    data_dir = write_tables(
        tmp_path, ballparks=[support.park(1, "S1")], forecast_refreshes=[refresh]
    )
    assert forecasts.stream_forecast_vs_observed(spark, data_dir, out_dir).count() == 0
    in_window = observation(1, "2025-07-02T01:59:59Z", temperature=25.0)
    out_of_window = observation(2, "2025-07-02T02:00:00Z", temperature=40.0)
    append_parquet_file(tmp_path, "station_observations", [in_window, out_of_window])
    comparison_df = forecasts.stream_forecast_vs_observed(spark, data_dir, out_dir)
    assert collect_sorted_rows(comparison_df, "observed_max_f", "overtaken") == [
        (77, True)
    ]


def test_correction_removes_only_game_in_month(spark, tmp_path, out_dir):
    def make_game_line(park_id):
        return support.make_game_log_line(
            date="2025/07/01", game_number=0, home_team="T", park_id=park_id
        )

    lines = support.make_line_rows(
        "a.txt", [make_game_line("PRK01"), support.make_game_log_line(162), "no key"]
    )
    data_dir = write_tables(tmp_path, ballparks=[support.park(1)], gamelog_lines=lines)
    assert collect_sorted_rows(
        games.stream_game_baselines(spark, data_dir, out_dir), "game_count"
    ) == [(1,)]
    append_parquet_file(
        tmp_path,
        "gamelog_lines",
        support.make_line_rows("a_fix.txt", [make_game_line("ELSEWHERE")]),
    )
    assert games.stream_game_baselines(spark, data_dir, out_dir).count() == 0
    quarantined_df = Workspace(spark, out_dir).screened("game_record_log").quarantined()
    assert collect_sorted_rows(quarantined_df, "line_no", "problem") == [
        (2, "too many fields"),
        (3, "incomplete key"),
    ]


def test_ingests_raw_log_files_incrementally(spark, tmp_path, out_dir):
    def ingest_log_file(file_name, *durations):
        game = {
            "date": "2025/07/01",
            "game_number": 0,
            "home_team": "T",
            "park_id": "PRK01",
        }
        records = (
            support.make_game_log_line(**game, game_time_minutes=minutes)
            for minutes in durations
        )
        (tmp_path / "gamelogs" / file_name).write_text("\n".join(records))
        return collect_sorted_rows(
            games.stream_game_baselines(spark, data_dir, out_dir), "game_time_minutes"
        )

    data_dir = write_tables(tmp_path, ballparks=[support.park(1)])
    (tmp_path / "gamelogs").mkdir()
    assert ingest_log_file("b.txt", 200, 150) == [(150,)]
    assert ingest_log_file("a.txt", 99) == [(150,)]
    assert ingest_log_file("b_fix.txt", 160) == [(160,)]
