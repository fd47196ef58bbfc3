"""Edge-case tests for column expressions."""

import csv
import io
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from parkcast.functions import conditions, line_scores, rounding, times, wind
from parkcast.functions.delimited import CSV, Dialect
from parkcast.functions.means import exact_mean, mean_of_tenths
from parkcast.operators import weather
from tests.support import evaluate_column_function, create_df

ROUNDING_BOUNDARY_VALUES = [numerator / 2000 for numerator in range(-9000, 9000)] + [
    2.675,
    172.175,
    1e15 + 0.5,
]

# Each entry is (function, argument types, {input: expected output}).
EXAMPLES = [
    (rounding.whole, "double", {36.5: 36, 37.5: 38, -2.5: -2, 1e12: None, None: None}),
    (
        rounding.scaled_half_away,
        "double",
        {0.125: 0.13, -0.125: -0.13, 1.005: 1.0, None: None},
    ),
    (weather.daily_fahrenheit, "double", {22.3: 72.1, -40.0: -40.0, None: None}),
    (weather.daily_mph, "double", {16.4: 10.2, 0.0: 0.0}),
    (weather.rain_inches, "double", {4.0: 0.157, 0.1: 0.004}),
    (weather.snow_inches, "double", {0.14: 0.055}),
    (
        wind.compass_sector,
        "double",
        {22.4: "N", 22.5: "NE", 360.0: "N", -45.0: "NW", None: None},
    ),
    (
        wind.observed_cardinal,
        "double",
        {22.5: "N", 67.5: "E", 360.0: "N", None: "Variable"},
    ),
    (
        wind.field_sector,
        "int",
        {
            19: "In from Center",
            202: "Out to Dead Center Field",
            360: "In from Left Center Field",
        },
    ),
    (
        wind.field_flow,
        "int",
        {101: "in", 102: "cross", 124: "out", 281: "out", 304: "in"},
    ),
    (
        wind.cardinal_degrees,
        "string",
        {
            " ssw\t": 202,
            "NNE": 22,
            "ENE": 68,
            "N": 0,
            "VAR": None,
            "S W": None,
            "": None,
            None: None,
        },
    ),
    (
        wind.speed_from_text,
        "string",
        {
            "5 to 10 mph": 8,
            "10 to 15 mph": 12,
            "7.5 mph": 6,
            "Calm": None,
            "9" * 30: None,
            None: None,
        },
    ),
    (
        wind.bearing_gap,
        "int, int",
        {(350, 10): 20, (360, 0): 0, (0, 180): 180, (5, None): None},
    ),
    (
        conditions.code_description,
        "string",
        {"61": "Slight rain", "3.0": "Unknown", None: "Unknown"},
    ),
    (
        conditions.feels_like,
        "int, int, int",
        {(46, None, 42): 42, (12, None, 0): 12, (90, 99, 1): 99, (0, 0, 0): 0},
    ),
    (
        conditions.comfort,
        "int, int, int",
        {
            (46, 31, 0): "Excellent",
            (44, 31, 0): "Good",
            (85, 81, 30): "Good",
            (91, 81, 0): "Fair",
            (91, 65, 61): "Fair",
            (91, 81, 31): "Rough",
            (None, 99, 99): "Fair",
            (70, None, 0): "Fair",
        },
    ),
    (
        conditions.wind_label,
        "int, string",
        {(0, "SW"): "0 mph SW", (None, "SW"): "Calm SW"},
    ),
    (
        line_scores.line_total,
        "string",
        {"0(12)3x": 15, "x": 0, "1?": None, "": None, "1\n": None},
    ),
    (
        times.loose_date,
        "string",
        {
            " 2020/7/4 ": date(2020, 7, 4),
            "2024-02-29": date(2024, 2, 29),
            **dict.fromkeys(
                ["2020/02/30", "2020/07-04", "20/7/4", "0000-01-01", "2020-07-04T", ""]
            ),
        },
    ),
    (
        times.padded_date,
        "string",
        {"2020/07-04": date(2020, 7, 4), "2020/7/4": None, " 2020/07/04": None},
    ),
    (
        times.loose_timestamp,
        "string",
        {
            "2025/3/9 2:30": datetime(2025, 3, 9, 2, 30),
            " 2025-03-09 23:59:9 ": datetime(2025, 3, 9, 23, 59, 9),
            **dict.fromkeys(
                ["2025-03-09", "2025-03-09T02:30", "2025-03-09 24:00", "2025-03-09 2"]
            ),
        },
    ),
    (
        times.instant,
        "string",
        {
            "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
            "2025-12-31T23:45:00-00:30": datetime(2026, 1, 1, 0, 15),
            "2025-07-01T05:00:00+05:45": datetime(2025, 6, 30, 23, 15),
            **dict.fromkeys(
                ["2025-07-01T05:00:00", "2025-02-29T05:00:00Z", "2025-07-01T05:00:60Z"]
            ),
        },
    ),
    (times.month_name, "int", {0: "All", 7: "July", None: None}),
]


@pytest.mark.parametrize(
    "function, kinds, cases", EXAMPLES, ids=[f.__name__ for f, *_ in EXAMPLES]
)
def test_column_function_returns_expected_values(spark, function, kinds, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, kinds, cases)))
        == cases
    )


@pytest.mark.parametrize("places", [1, 2, 3])
def test_half_even_matches_python_round(spark, places):
    rounded = evaluate_column_function(
        spark,
        lambda value: rounding.half_even(value, places),
        "double",
        ROUNDING_BOUNDARY_VALUES,
    )
    assert rounded == [round(value, places) for value in ROUNDING_BOUNDARY_VALUES]


def test_half_even_matches_python_round_near_ties(spark):
    ties = [(2 * hundredths + 1) / 200 for hundredths in range(-300, 30000, 7)]
    values = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, tie, math.inf)
    ]
    assert evaluate_column_function(spark, rounding.half_even, "double", values) == [
        round(v, 2) for v in values
    ]


def test_half_away_rounds_exact_binary_value(spark):
    expected = [
        float(Decimal(v).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for v in ROUNDING_BOUNDARY_VALUES
    ]
    assert (
        evaluate_column_function(
            spark, rounding.half_away, "double", ROUNDING_BOUNDARY_VALUES
        )
        == expected
    )


@pytest.mark.parametrize("mean", [mean_of_tenths, exact_mean])
def test_means_are_exact_under_any_partitioning(spark, mean):
    tenths = random.Random(3).choices(range(-300, 1100), k=2000)
    df = create_df(
        spark, "value double", [(None,), *((tenth / 10,) for tenth in tenths)]
    )
    results = {
        df.repartition(num_partitions).agg(mean(col("value"))).first()[0]
        for num_partitions in (1, 7)
    }
    assert results == {sum(tenths) / 10 / len(tenths)}


def test_exact_mean_handles_decimal_overflow(spark):
    df = create_df(spark, "value string", [("1" + "0" * 30,), ("0",)])
    assert df.agg(exact_mean(col("value"))).first()[0] == 5e29


@pytest.mark.parametrize("dialect", [CSV, Dialect("|", "'"), Dialect("\t", '"')])
def test_dialect_parses_csv_writer_output(spark, dialect):
    rng = random.Random(5)
    records = [
        [
            "".join(rng.choices("a,|\t\"'\\ é", k=rng.randrange(5)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=dialect.delimiter, quotechar=dialect.quote).writerows(
        records
    )
    lines = buffer.getvalue().splitlines()
    assert evaluate_column_function(spark, dialect.fields, "string", lines) == records
    assert evaluate_column_function(
        spark, dialect.field_count, "string", lines
    ) == list(map(len, records))


def test_very_long_fields_and_line_scores_are_not_truncated(spark):
    field = 'a,"' * 50_000
    line = '1,"' + field.replace('"', '""') + '",2'
    assert evaluate_column_function(spark, CSV.fields, "string", [line]) == [
        ["1", field, "2"]
    ]
    assert evaluate_column_function(
        spark, line_scores.line_total, "string", ["1(10)" * 20_000]
    ) == [220_000]
