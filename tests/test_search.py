"""Test the grid join, pooled sums, nearest-neighbor search and timelines against brute force."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest

from parkcast.operators import pooled, similarity, timeline
from parkcast.operators.games import game_days
from parkcast.operators.nearest import nearest
from parkcast.operators.tolerance import Tolerance, join_within_tolerance
from tests.support import (
    create_df,
    game,
    create_input_df,
    collect_sorted_rows,
    target,
    weather,
)

TOLERANCES = [
    Tolerance(),
    Tolerance(0, 0, 0),
    Tolerance(3, 10, 60),
    Tolerance(25, 15, 132),
    Tolerance(9, 9, 200),
]
DAYS_SCHEMA = "site_id bigint, day int, temp_f double, wind_mph double, bearing int"


def generate_search_data(seed: int):
    """Generate weather points and whole-number queries, including exact matches and outliers.

    Points store temperature and wind speed in tenths of a unit.
    """
    rng = random.Random(seed)
    points = [
        (
            rng.choice([1, 1, 2]),
            rng.randrange(500, 800, 2),
            rng.randrange(0, 250, 5),
            rng.randrange(361),
        )
        for _ in range(400)
    ]
    points += [(1, 600, 100, 360)] * 15 + [(1, -900, 3000, 0), (3, 650, 50, 180)]
    queries = [
        (site, temp // 10, wind // 10, bearing)
        for site, temp, wind, bearing in rng.sample(points, 40)
    ]
    queries += [
        (1, 60, 10, 0),
        (1, -200, 0, 359),
        (2, 500, 400, 90),
        (3, 0, 0, 0),
        (4, 65, 5, 5),
    ]
    return points, queries


def compute_weather_differences(point, query) -> tuple[Fraction, Fraction, int]:
    bearing_diff = abs(point[3] - query[3])
    temp_diff, wind_diff = (
        abs(Fraction(point[axis], 10) - query[axis]) for axis in (1, 2)
    )
    return temp_diff, wind_diff, min(bearing_diff, 360 - bearing_diff)


def create_search_dfs(spark, points, queries):
    days = [
        (site, n, temp / 10, wind / 10, bearing)
        for n, (site, temp, wind, bearing) in enumerate(points)
    ]
    targets = [
        target(n, *forecast, site_id=site)
        for n, (site, *forecast) in enumerate(queries)
    ]
    return create_input_df(spark, "forecast_targets", targets), create_df(
        spark, DAYS_SCHEMA, days
    )


@pytest.mark.parametrize("sectors_only", [False, True], ids=["cells", "sectors"])
@pytest.mark.parametrize("tolerance", TOLERANCES, ids=str)
def test_grid_join_returns_each_match_once(spark, tolerance, sectors_only):
    points, queries = generate_search_data(1)
    limits = (tolerance.temperature, tolerance.speed, tolerance.bearing)
    expected = [
        (target_id, day)
        for target_id, query in enumerate(queries)
        for day, point in enumerate(points)
        if point[0] == query[0]
        and all(
            diff <= limit
            for diff, limit in zip(compute_weather_differences(point, query), limits)
        )
    ]
    assert expected
    result = join_within_tolerance(
        *create_search_dfs(spark, points, queries), tolerance, sectors_only=sectors_only
    )
    assert collect_sorted_rows(result, "target_id", "day") == expected


@pytest.mark.parametrize("levels", [1, 2, 5])
@pytest.mark.parametrize("keys", [["site_id"], []], ids=["own park", "all parks"])
def test_nearest_is_exact_at_any_depth(spark, keys, levels):
    points, queries = generate_search_data(2)
    expected = []
    for target_id, query in enumerate(queries):
        ranked = sorted(
            (
                sum(
                    (Fraction(diff) / scale) ** 2
                    for diff, scale in zip(
                        compute_weather_differences(point, query), (5, 5, 22)
                    )
                ),
                day,
            )
            for day, point in enumerate(points)
            if not keys or point[0] == query[0]
        )
        expected += [
            (target_id, rank, day) for rank, (_, day) in enumerate(ranked[:10], start=1)
        ]
    result = nearest(
        *create_search_dfs(spark, points, queries), keys, ["day"], levels=levels
    )
    assert collect_sorted_rows(result, "target_id", "position", "day") == expected


def test_nearest_keeps_duplicate_targets_and_drops_incomplete_rows(spark):
    target_rows = [target(1), target(1), target(2, site_id=None), target(3, high=None)]
    targets = create_input_df(spark, "forecast_targets", target_rows)
    north_wind_rows = [
        (1, 1, 68.0, 10.0, 360),
        (1, 2, 68.0, 10.0, 0),
        (1, 2, 68.0, 10.0, 0),
    ]
    days = create_df(
        spark,
        DAYS_SCHEMA,
        [*north_wind_rows, (1, 0, None, 10.0, 200), (None, 0, 68.0, 10.0, 200)],
    )
    result = nearest(targets, days, ["site_id"], ["day"], limit=2)
    assert (
        collect_sorted_rows(result, "target_id", "position", "day")
        == [(1, 1, 1)] * 2 + [(1, 2, 2)] * 2
    )
    assert nearest(targets, days.limit(0), ["site_id"], ["day"]).isEmpty()
    assert nearest(targets.limit(0), days, ["site_id"], ["day"]).isEmpty()


@pytest.mark.parametrize("tolerance", TOLERANCES, ids=str)
def test_pooled_counts_match_search_across_all_parks(spark, tolerance):
    points, queries = generate_search_data(3)
    dates = [str(date(2020, 1, 1) + timedelta(n)) for n in range(len(points))]
    weather_rows = [
        weather(
            day, round((temp - 320) / 18, 1), round(wind * 0.1609344, 1), bearing, site
        )
        for day, (site, temp, wind, bearing) in zip(dates, points)
    ]
    weather_df = create_input_df(
        spark, "gameday_weather", weather_rows + weather_rows[::3]
    )
    games = create_input_df(
        spark,
        "gamestats",
        [game(n, day, n % 7, points[n][0]) for n, day in enumerate(dates)],
    )
    targets = create_search_dfs(spark, points, queries)[0].drop("site_id")

    matches = similarity.find_all_matches(targets, games, weather_df, tolerance)
    summary = pooled.build_pooled_summary(game_days(games, weather_df))
    matched_targets = pooled.with_pooled_summary(targets, summary, tolerance).filter(
        "matched_game_count > 0"
    )
    assert collect_sorted_rows(
        matched_targets, "target_id", "matched_game_count"
    ) == collect_sorted_rows(matches.groupBy("target_id").count())


@pytest.mark.parametrize("dedupe, expected", [(False, (5, 6.8)), (True, (3, 7.33))])
def test_doubleheader_counts_four_times_unless_weather_is_deduplicated(
    spark, dedupe, expected
):
    games = [
        game(1, "2024-07-01", 4),
        game(2, "2024-07-01", 8),
        game(3, "2024-07-02", 10),
    ]
    weather_rows = [weather("2024-07-01"), weather("2024-07-01"), weather("2024-07-02")]
    days = game_days(
        create_input_df(spark, "gamestats", games),
        create_input_df(spark, "gameday_weather", weather_rows),
    )
    targets = create_input_df(spark, "forecast_targets", [target(1)])
    summary = similarity.with_summary(targets, days, dedupe_weather=dedupe)
    assert collect_sorted_rows(summary, "matched_game_count", "runs") == [expected]


def test_forecast_high_can_match_on_daily_max_temperature(spark):
    games = create_input_df(spark, "gamestats", [game(1, "2024-07-01")])
    weather_df = create_input_df(
        spark, "gameday_weather", [weather("2024-07-01", temperature_2m_max=30.0)]
    )
    targets = create_input_df(
        spark, "forecast_targets", [target(1, high=68), target(2, high=86)]
    )
    summary = similarity.with_summary(
        targets, game_days(games, weather_df, "temperature_2m_max")
    )
    assert collect_sorted_rows(summary, "target_id", "matched_game_count") == [
        (1, 0),
        (2, 1),
    ]


@pytest.fixture
def moments():
    """Generate probes and events that share two keys, near day boundaries days to years apart."""
    rng = random.Random(4)

    def generate_timestamp():
        day = datetime(2025, 3, 9) + timedelta(rng.choice([-700, 0, 1, 2, 40]))
        return day + timedelta(
            hours=rng.choice([0, 2, 3, 21]), seconds=rng.choice([-1, 0, 1])
        )

    subsecond_offsets = [timedelta(0), timedelta(microseconds=1)]
    probes = [
        (
            n,
            rng.choice(["a", "b", "c", None]),
            generate_timestamp() + rng.choice(subsecond_offsets),
        )
        for n in range(300)
    ]
    return probes, [
        (rng.choice("ab"), generate_timestamp(), rng.randrange(99)) for _ in range(40)
    ]


def create_timeline_dfs(spark, probes, events):
    return (
        create_df(spark, "probe int, key string, at timestamp_ntz", probes),
        create_df(spark, "key string, seen timestamp_ntz, value int", events),
    )


def test_asof_join_returns_latest_event(spark, moments):
    probes, events = moments
    expected = [
        (
            probe_id,
            *max(
                (e[1:] for e in events if e[0] == key and e[1] <= probe_ts),
                default=(None, None),
            ),
        )
        for probe_id, key, probe_ts in probes
    ]
    probes_df, events_df = create_timeline_dfs(spark, probes, events)
    matches = timeline.find_asof_events(probes_df, events_df, "key", "at", "seen")
    assert (
        collect_sorted_rows(
            timeline.join_asof_events(probes_df, matches, "key", "at"),
            "probe",
            "seen",
            "value",
        )
        == expected
    )


def test_lookahead_peak_respects_window_bounds(spark, moments):
    probes, events = moments
    expected = []
    for probe_id, key, probe_ts in probes:
        window_events = [
            e
            for e in events
            if e[0] == key and probe_ts <= e[1] < probe_ts + timedelta(hours=3)
        ]
        expected.append(
            (
                probe_id,
                *(max((e[i] for e in window_events), default=None) for i in (2, 1)),
            )
        )
    result = timeline.with_lookahead_peak(
        *create_timeline_dfs(spark, probes, events), "key", "at", "seen", "value", 10800
    )
    assert collect_sorted_rows(result, "probe", "peak", "last_at") == expected
