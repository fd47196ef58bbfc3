"""Tests for file readers and how load jobs handle malformed or missing input."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest

from parkcast.cli import main
from parkcast.errors import InputError
from parkcast.operators import columns, csv_tables
from parkcast.operators.roles import resolve_role_columns
from parkcast.operators.weather import enrich
from parkcast.plans import baselines, history, profiles, warehouse
from parkcast.plans.similarity import similarity_report
from parkcast.plans.steps import games as game_steps
from parkcast.plans.steps import tables as table_steps
from parkcast.schemas import GAME_LOG_FIELDS, INPUT_TABLES
from parkcast.sinks.workspace import Workspace
from parkcast.sources.inputs import Inputs
from parkcast.sources.text_files import read_csv, read_lines
from tests import support
from tests.support import (
    make_csv_line_rows,
    evaluate_column_function,
    create_df,
    read_published,
    collect_sorted_rows,
    settings,
    write_tables,
)


def write(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\r\n" for line in lines), encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("name", INPUT_TABLES)
def test_declared_schemas_match_file_schemas(spark, sample_dir, name):
    inputs = Inputs(spark, sample_dir)
    assert inputs.read(name).dtypes == inputs.read(name, as_stored=True).dtypes


def test_column_name_normalization_is_consistent_for_schemas_and_headers(spark):
    headers = [
        "Game Date",
        "2B",
        "%%",
        "",
        "Temp (F)",
        "temp_f",
        "a",
        "A",
        "a_2",
        " Entrée ",
    ]
    expected = "game_date col_2b column column_2 temp_f temp_f_2 a a_2 a_2_2 entr_e"
    assert columns.clean_column_names(headers) == expected.split()
    assert evaluate_column_function(
        spark, columns.clean_header, "array<string>", [headers]
    ) == [expected.split()]


@pytest.mark.parametrize(
    "names, expected",
    [
        (["soil_temperature", "temp", "avg_temp"], "avg_temp"),
        (["soil_temperature", "temp"], "temp"),
        (["attempts", "air_temperature", "soil_temperature"], "air_temperature"),
        (["attempts", "temp_f"], "attempts"),
        (["heat"], None),
    ],
)
def test_role_resolution_is_consistent_for_schemas_and_headers(spark, names, expected):
    lines_df = support.create_input_df(
        spark, "csv_lines", make_csv_line_rows("raw", "any", ",".join(names))
    )
    assert resolve_role_columns(names)["temperature"] == expected
    assert collect_sorted_rows(
        csv_tables.build_inventory(lines_df), "temperature_column"
    ) == [(expected,)]


def test_only_string_columns_with_temporal_names_are_coerced(spark):
    schema = "date string, date_2 string, end_date int, scan_datetime string"
    df = create_df(spark, schema, [("2020/7/24", "2020/7/24", 5, "2020-07-24 1:05")])
    coerced_df = df.transform(columns.coerce_dates).transform(columns.coerce_timestamps)
    assert collect_sorted_rows(coerced_df) == [
        (date(2020, 7, 24), "2020/7/24", 5, datetime(2020, 7, 24, 1, 5))
    ]


def test_read_csv_infers_schema_from_all_rows(spark, tmp_path):
    header = "Game Date,Count,Fee,Code,Open?,Note"
    write(tmp_path / "a.csv", header, *['2020/7/4,1,2,10,TRUE,"a ""b"", c\\"'] * 999)
    write(tmp_path / "b.csv", header, 'never,NULL,2.5,010,false,""')
    assert collect_sorted_rows(read_csv(spark, str(tmp_path)).distinct()) == [
        (None, None, 2.5, "010", False, None),
        (date(2020, 7, 4), 1, 2.0, "10", True, 'a "b", c\\'),
    ]


def test_read_csv_renames_empty_and_duplicate_headers(spark, tmp_path):
    df = read_csv(
        spark, write(tmp_path / "a.csv", "Date,DATE,,NULL", "2020-07-04,2020-07-04,1,2")
    )
    assert df.dtypes == [
        ("date", "date"),
        ("date_2", "string"),
        ("column", "bigint"),
        ("null", "bigint"),
    ]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 900)]
    write(tmp_path / "a b+c.txt", *lines)
    write(tmp_path / "other.txt", "only")
    write(tmp_path / "skipped.md", "not a log")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_rows = collect_sorted_rows(read_lines(spark, str(tmp_path), "*.txt"))
    assert [row[1:] for row in numbered_rows] == [
        *enumerate(lines, start=1),
        (1, "only"),
    ]
    assert numbered_rows[0][0].endswith("/a b+c.txt")


def test_parsed_log_fields_match_csv_reader(spark, awkward_dir):
    lines = {
        (row[0], row[1]): row.line
        for row in Inputs(spark, awkward_dir).log_lines().collect()
    }
    records = game_steps.repair_ragged_rows(spark, awkward_dir).collect()
    assert len(records) == sum(map(bool, lines.values()))
    for file_name, line_no, *fields, problem, rejected_line in records:
        line = lines[file_name, line_no]
        expected = [
            None if field in ("", "NULL") else field
            for field in next(csv.reader([line]))
        ]
        if len(expected) > 161:
            assert (fields, problem, rejected_line) == (
                [None] * 161,
                "too many fields",
                line,
            )
        else:
            assert (fields, problem, rejected_line) == (
                (expected + [None] * 161)[:161],
                None,
                None,
            )


def test_large_log_records_parse_without_failure_or_truncation(spark, tmp_path):
    note = "long, " * 200_000
    lines = support.make_line_rows(
        "a.txt", [support.make_game_log_line(additional_info=note), "," * 30_000]
    )
    records_df = game_steps.repair_ragged_rows(
        spark, write_tables(tmp_path, gamelog_lines=lines)
    )
    assert collect_sorted_rows(records_df, "problem", "additional_info") == [
        (None, note),
        ("too many fields", None),
    ]


def test_similarity_report_accepts_single_park_csv_and_json_files(spark, tmp_path):
    header = "date,temperature_2m_mean,windspeed_10m_max,wind_direction_10m_dominant"
    write(
        tmp_path / "gameday_weather.csv",
        header,
        "2020/07/24,20,16.1,5",
        "2020/07/25,20,16.1,90",
    )
    game_lines = ["date,home_score,visiting_score", "2020/07/24,3,4", "2020/07/25,1,0"]
    write(tmp_path / "gamestats.csv", *game_lines)
    forecast = {"highTemperatureF": 73, "windSpeedMph": 5, "windDirectionDegrees": 343}
    write(
        tmp_path / "today_forecast.json",
        json.dumps({"todayForecast": forecast}, indent=2),
    )
    assert collect_sorted_rows(
        similarity_report(spark, str(tmp_path)), "matched_game_count", "runs"
    ) == [(1, 7)]


def test_weather_build_accepts_csv_schedule_and_json_responses(spark, tmp_path):
    write(tmp_path / "game_dates.csv", "date", "2025/07/01", "", "2025/07/01")
    response = support.archive_response(1, "2025-08-01", ["2025-07-01"], rain_sum=[2.5])
    write(
        tmp_path / "archive_responses.json",
        json.dumps(response, default=datetime.isoformat),
    )
    weather_df = history.gameday_weather_build(spark, str(tmp_path), strict=True)
    assert (
        collect_sorted_rows(weather_df, "date", "rain_sum") == [("2025/07/01", 2.5)] * 2
    )


def test_csv_export_preserves_raw_log_values(spark, tmp_path, out_dir):
    raw_fields = {
        "date": "2025/02/30",
        "attendance": "about 9000",
        "additional_info": ' a "b", c\\ ',
    }
    record = support.make_game_log_line(park_id="PRK01", **raw_fields)
    multiline_record = support.make_game_log_line(additional_info="two\nlines")
    lines = (
        record,
        "",
        support.make_game_log_line(3),
        support.make_game_log_line(162),
        multiline_record,
    )
    write(tmp_path / "gamelogs" / "gl.txt", *lines)
    data_dir = write_tables(tmp_path, ballparks=[support.park(1)])
    exported_df = history.csv_export(spark, data_dir, out_dir)

    assert exported_df.columns == ["site_id", *GAME_LOG_FIELDS]
    assert collect_sorted_rows(exported_df, "site_id", *raw_fields) == [
        (None,) * 4,
        (1, *raw_fields.values()),
    ]
    quarantined_df = Workspace(spark, out_dir).screened("log_records").quarantined()
    assert collect_sorted_rows(quarantined_df, "line_no", "problem", "line") == [
        (4, "too many fields", support.make_game_log_line(162)),
        *(
            (5 + n, "unbalanced quotes", fragment)
            for n, fragment in enumerate(multiline_record.split("\n"))
        ),
    ]


def test_exported_fields_match_csv_reader(spark, awkward_dir, out_dir):
    history.csv_export(spark, awkward_dir, out_dir)
    source_rows = csv.reader(
        row.line for row in Inputs(spark, awkward_dir).log_lines().collect()
    )
    padded_rows = (
        (fields + [""] * 161)[:161] for fields in source_rows if 0 < len(fields) <= 161
    )
    lines_per_file = (
        file.read_text().splitlines()[1:]
        for file in Path(out_dir).glob("exports/**/*.csv")
    )
    exported_rows = [
        fields[1:] for lines in lines_per_file for fields in csv.reader(lines)
    ]
    assert sorted(exported_rows) == sorted(
        [field or "NULL" for field in fields] for fields in padded_rows
    )


@pytest.mark.parametrize("job", [history.gamelog_typed_games, history.csv_export])
def test_strict_mode_fails_on_extra_fields_before_commit(spark, tmp_path, out_dir, job):
    lines = support.make_line_rows(
        "a.txt", [support.make_game_log_line(), support.make_game_log_line(162)]
    )
    with pytest.raises(InputError, match="too many fields"):
        job(spark, write_tables(tmp_path, gamelog_lines=lines), out_dir, strict=True)
    assert not list(Path(out_dir).rglob("_COMMITTED"))


def test_forecasts_load_from_json_lines_and_multiline_json(spark, tmp_path):
    def make_document(high, **json_options):
        return json.dumps({"todayForecast": {"highTemperatureF": high}}, **json_options)

    forecast_dir = tmp_path / "today_forecast.json"
    write(forecast_dir / "lines.json", *map(make_document, range(497)), "")
    write(forecast_dir / "indented.json", make_document(497, indent=2))
    targets_df = Inputs(spark, str(tmp_path)).targets()
    assert collect_sorted_rows(targets_df, "high_temperature_f") == [
        (high,) for high in range(498)
    ]
    assert targets_df.select("target_id").distinct().count() == 498
    write(
        forecast_dir / "two.json",
        make_document(1, indent=2),
        make_document(2, indent=2),
    )
    with pytest.raises(InputError, match="several documents"):
        Inputs(spark, str(tmp_path)).targets()


def test_empty_log_directory_raises(spark, tmp_path):
    (tmp_path / "gamelogs").mkdir()
    with pytest.raises(InputError, match="no lines"):
        game_steps.gamelog_ingest(spark, str(tmp_path))


def test_warehouse_load_of_single_park_csv_files_is_idempotent(
    spark, tmp_path, out_dir
):
    write(
        tmp_path / "gamestats.csv",
        "Date,Home Team,home_score",
        "2020/07/24,A,3",
        "2020/07/24,A,NULL",
    )
    with pytest.raises(InputError, match="no table gameday_weather"):
        warehouse.warehouse_load(spark, str(tmp_path), out_dir)
    write(
        tmp_path / "gameday_weather.csv",
        "date,temperature_2m_max",
        *["2020/07/24,25.5"] * 6,
    )

    for _ in range(2):
        earliest_df = warehouse.warehouse_load(spark, str(tmp_path), out_dir)
        assert (
            collect_sorted_rows(earliest_df, "home_score", "temperature_2m_max")
            == [(3, 25.5)] * 5
        )
        assert collect_sorted_rows(spark.table("raw.gamestats"), "home_score") == [
            (None,),
            (3,),
        ]
    assert spark.catalog.databaseExists("analytics")
    report = {
        entry["table"]: entry
        for entry in read_published(out_dir, "reports/warehouse_load")
    }
    assert {
        name: (entry["row_count"], len(entry["sample"]))
        for name, entry in report.items()
    } == {
        "raw.gamestats": (2, 2),
        "raw.gameday_weather": (6, 5),
    }
    assert "temperature_2m_max DOUBLE" in report["raw.gameday_weather"]["schema"]


def test_warehouse_load_preserves_rows_and_schema(spark, awkward_dir):
    warehouse.warehouse_load(spark, awkward_dir)
    for name in ("gamestats", "gameday_weather"):
        source_df = Inputs(spark, awkward_dir).read(name)
        stored_df = spark.table(f"raw.{name}")
        assert stored_df.dtypes == source_df.dtypes
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(source_df)


def test_enrichment_skips_missing_source_columns(spark, tmp_path):
    write(
        tmp_path / "gameday_weather.csv",
        "site_id,date,rain_sum,Note",
        "1,2020/07/24,4.0,wet",
        "1,,,",
    )
    enriched_df = history.weather_enrich(spark, str(tmp_path))
    assert enriched_df.columns == [
        "site_id",
        "date",
        "rain_sum",
        "rain_sum_inches",
        "note",
    ]
    assert collect_sorted_rows(enriched_df, "rain_sum_inches", "note") == [
        (None, None),
        (0.157, "wet"),
    ]
    assert collect_sorted_rows(enrich(enriched_df)) == collect_sorted_rows(enriched_df)


@pytest.mark.parametrize("lines", [[], ["2020/07/24,3,25.5", "2020/07/25,0,21.0"]])
def test_weather_csv_without_header_raises(spark, tmp_path, lines):
    write(tmp_path / "gameday_weather.csv", *lines)
    with pytest.raises(InputError, match="no header"):
        history.weather_enrich(spark, str(tmp_path))


def test_baselines_use_humidity_column_when_present(spark, tmp_path, out_dir):
    header = "date,temperature_2m_mean,windspeed_10m_max,humidity,Relative Humidity"
    write(
        tmp_path / "gameday_weather.csv",
        header,
        "2020/07/24,20,0,1,50",
        "2020/07/25,,0,1,50.25",
    )
    report_df = baselines.weather_baseline_report(spark, str(tmp_path), out_dir)
    assert collect_sorted_rows(report_df, "month", "temperature", "humidity") == [
        ("All", 68, 50.12),
        ("July", 68, 50.12),
    ]
    [document] = read_published(out_dir, "documents/weather_baseline")
    assert document["metadata"]["columns"]["humidity"] == "relative_humidity"


def test_csv_directories_load_as_catalog_tables(spark, tmp_path):
    table_dir = tmp_path / "csv" / "staging" / "gate_scans"
    write(table_dir / "1.csv", "Scan DateTime,Gate #", "2024/1/5 3:04,007")
    write(table_dir / "2.csv", "Scan DateTime,Gate #", "soon,12")
    summary_df = warehouse.csv_table_load(spark, str(tmp_path))
    assert collect_sorted_rows(
        summary_df, "column_name", "data_type", "row_count", "non_null_count"
    ) == [
        ("gate", "string", 2, 2),
        ("scan_datetime", "timestamp", 2, 1),
    ]
    assert collect_sorted_rows(spark.table("staging.gate_scans")) == [
        (None, "12"),
        (datetime(2024, 1, 5, 3, 4), "007"),
    ]
    json_records = [
        json.loads(text)
        for (text,) in collect_sorted_rows(
            table_steps.csv_ingest(spark, str(tmp_path)), "row"
        )
    ]
    assert json_records == [
        {"scan_datetime": "2024-01-05T03:04:00.000", "gate": "007"},
        {"scan_datetime": None, "gate": "12"},
    ]


def test_files_in_different_dialects_load_as_one_table(spark, tmp_path):
    files = [
        [
            "When,Note,Seen",
            '2024-03-04,"a, b; c",2024-03-04T05:06',
            "2024/3/25,it's,2024-03-25",
        ],
        [
            "When;Note;Seen",
            '04.03.2024;"a, b; c";4.3.2024 5:06',
            "25.03.2024;it's;25.3.2024 0:00",
        ],
        [
            "When|Note|Seen",
            "3/4/2024|'a, b; c'|3/4/2024 05:06:00",
            "3/25/2024|'it''s'|3/25/2024 0:0",
        ],
        [
            "When\tNote\tSeen",
            "2024.03.04\ta, b; c\t2024-03-04 05:06",
            "2024.03.25\tit's\t2024-03-25",
        ],
        ["When;Note;Seen", "25/03/2024;it's;25/03/2024"],
    ]
    lines = [
        row
        for n, file in enumerate(files)
        for row in make_csv_line_rows("raw", "diary", *file, part=n)
    ]
    detected_df = warehouse.csv_dialect_detection(
        spark, write_tables(tmp_path, csv_lines=lines)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            detected_df.where("position = 1"),
            "file_name",
            "delimiter",
            "quote",
            "date_order",
        )
    ] == [
        (",", '"', "year-month-day"),
        (";", '"', "day-month-year"),
        ("|", "'", "month-day-year"),
        ("\t", '"', "year-month-day"),
        (";", '"', "day-month-year"),
    ]
    assert collect_sorted_rows(spark.table("raw.diary")) == [
        *[(date(2024, 3, 4), "a, b; c", datetime(2024, 3, 4, 5, 6))] * 4,
        *[(date(2024, 3, 25), "it's", datetime(2024, 3, 25))] * 5,
    ]


def test_ambiguous_date_order_is_flagged(spark, tmp_path):
    lines = make_csv_line_rows("raw", "unclear", "day", "03/04/2025", "05/06/2025")
    detected_df = warehouse.csv_dialect_detection(
        spark, write_tables(tmp_path, csv_lines=lines)
    )
    assert collect_sorted_rows(detected_df, "date_order", "ambiguous") == [
        ("month-day-year", True)
    ]


def test_dialect_detection_preserves_free_text_and_day_first_dates(
    spark, tmp_path, out_dir
):
    raw_dates = [*(f"{day}/03/2025" for day in (13, 14, 15)), "tbd", *[""] * 6]
    remarks = [*["2025-01-01"] * 8, "see log", "windy"]
    lines = make_csv_line_rows(
        "raw", "visits", "date,remark", *map(",".join, zip(raw_dates, remarks))
    )
    lines += make_csv_line_rows(
        "raw", "visits", "date,remark", "03/05/2025,last", part=1
    )
    warehouse.csv_dialect_detection(
        spark, write_tables(tmp_path, csv_lines=lines), out_dir
    )
    stored_df = spark.table("raw.visits")
    assert collect_sorted_rows(stored_df, "remark") == sorted(
        (remark,) for remark in [*remarks, "last"]
    )
    assert [
        f"{day:%m-%d}" for (day,) in collect_sorted_rows(stored_df.dropna(), "date")
    ] == [
        "03-13",
        "03-14",
        "03-15",
        "05-03",
    ]
    quarantined_df = Workspace(spark, out_dir).screened("csv_values").quarantined()
    assert collect_sorted_rows(
        quarantined_df, "line_no", "column_name", "raw_text"
    ) == [(5, "date", "tbd")]


@pytest.mark.parametrize(
    "job", [warehouse.csv_table_load, warehouse.csv_dialect_detection]
)
def test_quarantines_multiline_records_and_rejects_header_mismatch(
    spark, tmp_path, out_dir, job
):
    table_dir = tmp_path / "csv" / "raw" / "notes"
    write(table_dir / "1.csv", "n,note", '1,"two', 'lines"', '2,5" of rain', '3,"a, b"')
    job(spark, str(tmp_path), out_dir)
    assert collect_sorted_rows(spark.table("raw.notes")) == [
        (2, '5" of rain'),
        (3, "a, b"),
    ]
    quarantined_df = Workspace(spark, out_dir).screened("csv_records").quarantined()
    assert collect_sorted_rows(quarantined_df, "line") == [('1,"two',), ('lines"',)]
    write(table_dir / "2.csv", "note,n", "x,4")
    with pytest.raises(InputError, match="differ in header"):
        job(spark, str(tmp_path), out_dir)


@pytest.mark.parametrize("job", [warehouse.csv_table_load, table_steps.csv_ingest])
def test_file_scan_count_does_not_grow_with_table_count(spark, tmp_path, job):
    lines = [
        row
        for n in range(11)
        for row in make_csv_line_rows("many", f"t{n}", "n", str(n))
    ]
    result_df = job(spark, write_tables(tmp_path, csv_lines=lines))
    assert support.physical_plan(result_df).count("FileScan") == 2
    assert result_df.count() == 11


def test_dialect_detection_identifies_sample_files_as_standard_csv(spark, sample_dir):
    detected_df = warehouse.csv_dialect_detection(spark, sample_dir)
    assert collect_sorted_rows(detected_df.select("delimiter", "quote").distinct()) == [
        (",", '"')
    ]
    reference_pdf = support.run_reference_sql("csv_table_load", sample_dir).to_pandas()
    # Detection also parses ISO formats the standard loader rejects: 'T'-separated and date-only.
    timestamps_pdf = support.run_reference_sql(
        "coerce_timestamps", sample_dir
    ).to_pandas()
    rejected_pdf = timestamps_pdf[timestamps_pdf.timestamp_value.isna()]
    iso_timestamps = pd.to_datetime(
        rejected_pdf.raw_text, format="ISO8601", errors="coerce"
    )
    extra_counts = reference_pdf.column_name.map(
        iso_timestamps.groupby(rejected_pdf.column_name).count()
    ).fillna(0)
    reference_pdf["stored_values"] = reference_pdf.non_null_count + extra_counts
    result_columns = ["table_name", "column_name", "data_type", "stored_values"]
    expected_pdf = reference_pdf[reference_pdf.data_type != "string"][result_columns]
    assert set(collect_sorted_rows(detected_df, *result_columns)) >= set(
        map(tuple, expected_pdf.values)
    )


@pytest.mark.parametrize("job", [profiles.table_role_ranking, table_steps.csv_ingest])
def test_input_without_tables_raises(spark, tmp_path, job):
    with pytest.raises(InputError, match="no tables"):
        job(spark, write_tables(tmp_path))


def test_catalog_tables_can_be_ranked(spark, tmp_path):
    lines = make_csv_line_rows(
        "trial", "gauge", "date,temp", "2024-07-01,3"
    ) + make_csv_line_rows("trial", "seats", "n")
    data_dir = write_tables(tmp_path, csv_lines=lines)
    warehouse.csv_table_load(spark, data_dir)
    ranked_df = table_steps.profile_tables(spark, data_dir, ["trial"])
    assert collect_sorted_rows(ranked_df, "position", "table_name", "score") == [
        (1, "gauge", 21),
        (2, "seats", 0),
    ]


def test_raw_tables_are_ranked_and_sampled(spark, awkward_dir):
    ranked_df = table_steps.profile_tables(spark, awkward_dir)
    assert collect_sorted_rows(
        ranked_df, "position", "table_name", "score", "temperature_column"
    ) == [
        (1, "gameday_weather", 49, "temperature_2m_mean_fahrenheit"),
        (2, "gamestats", 19, None),
    ]
    sample_rows = collect_sorted_rows(
        table_steps.table_sample(spark, awkward_dir), "table_name", "row"
    )
    assert [name for name, _ in sample_rows] == ["gameday_weather"] * 5 + [
        "gamestats"
    ] * 5
    ids = {(json.loads(text)["game_id"],) for _, text in sample_rows[5:]}
    assert len(ids) == 5 and ids < set(
        collect_sorted_rows(Inputs(spark, awkward_dir).games(), "game_id")
    )


def test_cli_runs_job_with_options(spark, tmp_path, out_dir, capsys):
    data_dir = write_tables(
        tmp_path,
        gamestats=[support.game(1, "2024-07-01")],
        gameday_weather=[support.weather("2024-07-01")],
        forecast_targets=[support.target(1, high=75), support.target(2, high=None)],
    )
    main(
        [
            "similar_game_summary",
            "--data",
            data_dir,
            "--out",
            out_dir,
            "--tolerance",
            "7,5,22",
        ]
    )
    stored_df = Workspace(spark, out_dir).table("similar_game_summary").read()
    assert collect_sorted_rows(stored_df, "target_id", "matched_game_count") == [(1, 1)]
    with pytest.raises(SystemExit, match="1"):
        main(["similarity_report", "--data", data_dir, "--out", out_dir, "--strict"])
    assert "incomplete forecast" in capsys.readouterr().err
