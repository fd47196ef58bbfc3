"""Test data builders and assertion helpers. All parks, teams and response bodies are synthetic."""

import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from parkcast import plain_sql
from parkcast.schemas import GAME_LOG_FIELDS, INPUT_TABLES, WEATHER_MEASURES, to_ddl

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a flat DDL schema such as 'a int, b string'."""
    columns = dict(column.split() for column in schema.split(", "))
    table = create_arrow_table(columns, (dict(zip(columns, row)) for row in rows))
    return spark.createDataFrame(table, schema)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema from dicts. Omitted columns are null."""
    return spark.createDataFrame(
        create_arrow_table(INPUT_TABLES[table_name], rows),
        to_ddl(INPUT_TABLES[table_name]),
    )


def append_parquet_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(create_arrow_table(INPUT_TABLES[table_name], rows), part_path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table_name in INPUT_TABLES:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_name in INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(plain_sql.load_statement(query_name)))


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_reference_sql(query_name, data_dir)
    assert result.columns == expected.column_names
    assert [ARROW_TYPES[dtype] for _, dtype in result.dtypes] == expected.schema.types
    assert_same_rows(result.collect(), (row.values() for row in expected.to_pylist()))


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert rows match in any order. Floats use a tolerance because summation order can vary."""

    def sort_rows(rows: Iterable) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            exact_values = [
                repr(value) for value in row if not isinstance(value, float)
            ]
            return exact_values, [
                round(value, 6) for value in row if isinstance(value, float)
            ]

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only `columns` if given."""
    rows = map(tuple, (result.select(*columns) if columns else result).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_column_function(
    spark: SparkSession, column_fn, arg_types: str, cases: Iterable
) -> list:
    """Evaluate a column function for each case, given as one argument or a tuple of arguments."""
    schema = ", ".join(
        f"arg{index} {dtype}" for index, dtype in enumerate(arg_types.split(", "))
    )
    df = create_df(
        spark, schema, (case if isinstance(case, tuple) else (case,) for case in cases)
    )
    return [
        row[0]
        for row in df.select(column_fn(*map(df.__getitem__, df.columns))).collect()
    ]


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def read_published(out_dir: str, name: str, part: str = "rows") -> list[dict]:
    """Read the latest committed version's JSON Lines files as a non-Spark consumer would."""
    latest_version_dir = max((Path(out_dir) / name).glob("*/_COMMITTED")).parent
    files = sorted((latest_version_dir / part).glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def park(site_id: int, *stations: str, timezone: str = "America/Chicago") -> dict:
    return {
        "site_id": site_id,
        "park_id": f"PRK{site_id:02d}",
        "name": f"Park {site_id}",
        "timezone": timezone,
        "latitude": 40.0,
        "longitude": -90.0,
        "observation_stations": [
            f"https://wx.example/stations/{station_id}" for station_id in stations
        ],
    }


def game(
    game_id: int, day: str | None, runs: int | None = 9, site_id: int = 1, **overrides
) -> dict:
    return {
        "game_id": game_id,
        "site_id": site_id,
        "date": day and date.fromisoformat(day),
        "game_number": 0,
        "home_team": f"HOME{site_id}",
        "visiting_team": "AWAY",
        "home_score": runs,
        "visiting_score": 0,
        "home_home_runs": 1,
        "visiting_home_runs": 0,
        "game_time_minutes": 170,
        **overrides,
    }


def weather(
    day: str, celsius=20.0, wind_kmh=16.1, bearing=200, site_id: int = 1, **overrides
) -> dict:
    """Build a daily weather row, defaulting to 68 degrees Fahrenheit and a 10 mph wind."""
    return {
        "site_id": site_id,
        "date": date.fromisoformat(day),
        "temperature_2m_mean": celsius,
        "windspeed_10m_max": wind_kmh,
        "wind_direction_10m_dominant": bearing,
        **overrides,
    }


def target(
    target_id: int, high=68, speed=10, bearing=200, site_id: int = 1, **overrides
) -> dict:
    return {
        "target_id": target_id,
        "site_id": site_id,
        "generated_at": datetime(2025, 7, 1, 12),
        "high_temperature_f": high,
        "wind_speed_mph": speed,
        "wind_direction_degrees": bearing,
        **overrides,
    }


def observation(
    observation_id: int, timestamp: str | None, station_id: str = "S1", **values
) -> dict:
    description = values.pop("textDescription", "Clear")
    fetched_at = values.pop("fetched_at", datetime(2025, 7, 1, 12))
    measurements = {
        key: {"unitCode": "x", "value": value} for key, value in values.items()
    }
    body = {
        "properties": {
            "timestamp": timestamp,
            "textDescription": description,
            **measurements,
        }
    }
    return {
        "observation_id": observation_id,
        "station_id": station_id,
        "fetched_at": fetched_at,
        "body": json.dumps(body),
    }


def period(
    start_time: str | None, temperature=68, daytime: bool | None = True, **overrides
) -> dict:
    wind = {"windSpeed": "10 mph", "windDirection": "SSW"}
    return {
        "startTime": start_time,
        "isDaytime": daytime,
        "temperature": temperature,
        **wind,
        **overrides,
    }


def refresh(
    refresh_id: int, fetched_at: str, periods=(), hours=(), site_id=1, **overrides
) -> dict:
    return {
        "refresh_id": refresh_id,
        "site_id": site_id,
        "fetched_at": datetime.fromisoformat(fetched_at),
        "forecast_body": json.dumps({"properties": {"periods": list(periods)}}),
        "hourly_body": json.dumps({"properties": {"periods": list(hours)}}, indent=1),
        **overrides,
    }


def archive_response(
    response_id: int, fetched_at: str, days: list[str], site_id=1, **daily_overrides
) -> dict:
    daily = {
        "time": days,
        **dict.fromkeys(WEATHER_MEASURES, [1] * len(days)),
        **daily_overrides,
    }
    return {
        "response_id": response_id,
        "site_id": site_id,
        "fetched_at": datetime.fromisoformat(fetched_at),
        "body": json.dumps({"daily": daily}),
    }


def make_game_log_line(num_fields: int = len(GAME_LOG_FIELDS), **values) -> str:
    """Build a game log CSV line from the given values, truncated or padded to `num_fields`."""
    fields = [values.get(name, "") for name in GAME_LOG_FIELDS] + [""] * num_fields
    quoted = (
        '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v)
        for v in fields
    )
    return ",".join(list(quoted)[:num_fields])


def make_line_rows(file_name: str, lines: Iterable[str], **overrides) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line, **overrides}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_csv_line_rows(
    schema_name: str, table_name: str, *lines: str, part: int = 0
) -> list[dict]:
    file_name = f"{schema_name}/{table_name}/{part}.csv"
    return make_line_rows(
        file_name, lines, schema_name=schema_name, table_name=table_name
    )
