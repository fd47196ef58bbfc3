"""Tests for the published JSON documents, parsed without Spark."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from parkcast.operators import documents
from parkcast.plans import dashboard, forecasts, live, similarity
from parkcast.sinks.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    game,
    observation,
    park,
    period,
    read_published,
    refresh,
    collect_sorted_rows,
    target,
    weather,
    write_tables,
)

NOW = "2025-07-05T17:00:00+00:00"
PERIODS = [
    period("2025-07-05T12:00:00-05:00", 70, name="Today", shortForecast="Sunny"),
    period("2025-07-05T18:00:00-05:00", 55, daytime=False),
    period("2025-07-06T22:00:00-05:00", 80),
]
LOCATION = {
    "name": "Park 1",
    "city": None,
    "timezone": "America/Chicago",
    "latitude": 40.0,
    "longitude": -90.0,
}
TODAY_FORECAST = {
    "generatedAt": NOW,
    "forecastDate": "2025-07-05T12:00:00-05:00",
    "periodName": "Today",
    "summary": "Sunny",
    "highTemperatureF": 70,
    "windSpeedMph": 10,
    "windDirectionCardinal": "SSW",
    "windDirectionDegrees": 202,
}
TABLES = {
    "ballparks": [park(1, "S1"), park(2)],
    "gamestats": [game(1, "2024-07-01", 8), game(2, "2023-06-01", None)],
    "gameday_weather": [
        weather("2024-07-01", precipitation_sum=1.0),
        weather("2023-06-01", 10.0),
    ],
    "forecast_refreshes": [refresh(7, "2025-07-05 17:00", PERIODS)],
    "station_observations": [
        observation(1, "2025-07-05T11:50:00-05:00", temperature=25.0)
    ],
}


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("page"), **TABLES)
    rows = dashboard.report_documents_export(spark, data_dir).collect()
    return {
        (site_id, kind): payload and json.loads(payload)
        for site_id, kind, payload in rows
    }


def test_export_has_row_per_park_and_document_kind(exported):
    assert [
        document for (site_id, _), document in exported.items() if site_id == 2
    ] == [None] * 6
    assert len(exported) == 12


def test_conditions_document(exported):
    assert exported[1, "conditions"] == {
        "schemaVersion": 1,
        "generatedAt": NOW,
        "location": LOCATION,
        "source": {**documents.PROVIDER, "observationStationId": "S1"},
        "current": {
            "updatedAt": "2025-07-05T11:50:00-05:00",
            "summary": "Clear",
            "temperatureF": 77,
            "feelsLikeF": 77,
            "heatIndexF": 77,
            "windChillF": 77,
            "humidityPercent": None,
            "rainChancePercent": 0,
            "comfort": "Fair",
            "wind": {
                "speedMph": None,
                "directionCardinal": "Variable",
                "label": "Calm Variable",
            },
        },
        "forecast": [
            dict(
                date=PERIODS[0]["startTime"],
                label="Sat",
                summary="Sunny",
                highF=70,
                lowF=55,
            ),
            dict(
                date=PERIODS[2]["startTime"],
                label="Sun",
                summary="Forecast unavailable",
                highF=80,
                lowF=80,
            ),
        ],
    }


def test_forecast_document(exported):
    assert exported[1, "today_forecast"] == {
        "schemaVersion": 1,
        "location": LOCATION,
        "source": documents.PROVIDER,
        "todayForecast": TODAY_FORECAST,
    }


def test_similarity_document(exported):
    assert exported[1, "similarity"] == {
        "generated_at": NOW,
        "source": {"joined_tables": ["raw.gamestats", "raw.gameday_weather"]},
        "forecast_input": TODAY_FORECAST,
        "criteria": {
            "temperature_f": {"target": 70, "tolerance": 5},
            "wind_speed_mph": {"target": 10, "tolerance": 5},
            "wind_direction_degrees": {"target": 202, "tolerance": 22},
        },
        "results": {
            "matched_game_count": 1,
            "averages": {"runs": 8, "home_runs": 1, "game_time_minutes": 170},
        },
        "matches": [
            {
                "date": "2024-07-01",
                "historical_temperature_f": 68,
                "historical_wind_speed_mph": 10,
                "historical_wind_direction_degrees": 200,
                "total_runs": 8,
                "total_home_runs": 1,
                "game_time_minutes": 170,
                "temperature_delta": 2,
                "wind_speed_delta": 0,
                "wind_direction_delta": 2,
            }
        ],
    }


def test_weather_baseline_document(exported):
    def averages(temperature):
        return {"temperature": temperature, "wind_speed": 10, "humidity": None}

    document = exported[1, "weather_baseline"]
    assert list(document) == ["generated_at", "source", "metrics", "metadata"]
    assert document["metrics"] == {
        "all_days": averages(59),
        "by_month": [
            {
                "month_number": 6,
                "month": "June",
                "averages": averages(50),
                "record_count": 1,
            },
            {
                "month_number": 7,
                "month": "July",
                "averages": averages(68),
                "record_count": 1,
            },
        ],
    }
    assert document["metadata"]["columns"]["humidity"] is None


def test_game_baseline_document(exported):
    def averages(runs):
        team_home_runs = {"home_team_home_runs": 1, "visiting_team_home_runs": 0}
        return {
            "runs": runs,
            "home_runs": 1,
            **team_home_runs,
            "game_time_minutes": 170,
        }

    document = exported[1, "game_baseline"]
    assert list(document) == [
        "generated_at",
        "source",
        "summary",
        "metrics",
        "metadata",
    ]
    assert document["summary"] == {
        "game_count": 2,
        "date_min": "2023-06-01",
        "date_max": "2024-07-01",
    }
    assert document["metrics"] == {
        "all_games": {"game_count": 2, "averages": averages(8)},
        "by_month": [
            {
                "month_number": 6,
                "month": "June",
                "game_count": 1,
                "averages": averages(None),
            },
            {
                "month_number": 7,
                "month": "July",
                "game_count": 1,
                "averages": averages(8),
            },
        ],
    }


def test_profile_document(exported):
    document = exported[1, "profile"]
    assert list(document) == ["generated_at", "summary", "cards", "series", "metadata"]
    assert [
        (card["id"], card["value"], card["unit"]) for card in document["cards"]
    ] == [
        ("avg_temp", 59, "F"),
        ("avg_wind_speed", 10, "mph"),
        ("precip_days", 1, "days"),
    ]
    assert document["series"]["temperature_over_time"] == [
        {"date": "2023-06-01", "value": 50},
        {"date": "2024-07-01", "value": 68},
    ]
    assert (
        document["metadata"]["detected_columns"]["wind_speed"]
        == "windspeed_10m_max_mph"
    )


def test_unmatched_target_has_null_averages_and_empty_matches(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, forecast_targets=[target(1, 0, 0, 0), target(2, speed=None)]
    )
    similarity.similarity_report(
        spark, data_dir, out_dir, as_of=datetime(2025, 7, 5, 17, tzinfo=UTC)
    )
    [document] = read_published(out_dir, "documents/similarity")
    assert (document["target_id"], document["generated_at"], document["matches"]) == (
        1,
        NOW,
        [],
    )
    assert document["results"] == {
        "matched_game_count": 0,
        "averages": {"runs": None, "home_runs": None, "game_time_minutes": None},
    }
    quarantined_df = (
        Workspace(spark, out_dir).screened("similarity_targets").quarantined()
    )
    assert collect_sorted_rows(quarantined_df, "target_id", "problem") == [
        (2, "incomplete forecast")
    ]


def test_similarity_documents_list_recent_games_in_order(spark, awkward_dir, out_dir):
    similarity.similarity_report(spark, awkward_dir, out_dir)
    published_matches = [
        (document["target_id"], position, match["date"], match["game_time_minutes"])
        for document in read_published(out_dir, "documents/similarity")
        for position, match in enumerate(document["matches"], start=1)
    ]
    recent_df = similarity.recent_similar_games(spark, awkward_dir)
    recent_df = recent_df.selectExpr(
        "target_id", "position", "string(date)", "game_time_minutes"
    )
    assert sorted(published_matches) == collect_sorted_rows(recent_df)


def test_similarity_stage_reuses_published_forecasts(spark, tmp_path, out_dir):
    forecasts.today_forecast_report(
        spark, write_tables(tmp_path / "all", **TABLES), out_dir
    )
    history_tables = {name: TABLES[name] for name in ("gamestats", "gameday_weather")}
    data_dir = write_tables(tmp_path / "history", **history_tables)
    result_df = similarity.forecast_to_similar_games(
        spark, data_dir, out_dir, reuse_forecasts=True
    )
    assert collect_sorted_rows(result_df, "refresh_id", "status", "runs") == [
        (7, "matched", 8)
    ]


def test_failed_refreshes_are_quarantined_with_a_reason(spark, tmp_path, out_dir):
    refreshes = [
        refresh(1, "2025-07-05 17:00", site_id=9),
        refresh(2, "2025-07-05 17:00", site_id=2),
        refresh(3, "2025-07-05 16:49:59.999999"),
        refresh(4, "2025-07-05 17:00", forecast_body="{"),
        refresh(5, "2025-07-05 17:00", hourly_body=None),
        refresh(6, "2025-07-05 16:50"),
    ]
    data_dir = write_tables(tmp_path, **TABLES | {"forecast_refreshes": refreshes})
    assert collect_sorted_rows(
        live.current_conditions_report(spark, data_dir, out_dir), "refresh_id"
    ) == [(6,)]
    quarantined_df = Workspace(spark, out_dir).screened("refreshes").quarantined()
    assert collect_sorted_rows(
        quarantined_df, "refresh_id", "problem", "forecast_body"
    ) == [
        (1, "unlisted park", None),
        (2, "no station", None),
        (3, "no reading", None),
        (4, "unreadable forecast", "{"),
        (5, "unreadable hourly forecast", None),
    ]


def test_live_documents_update_only_on_newer_valid_refresh(spark, tmp_path, out_dir):
    def publish(refresh_row):
        refresh_dir = tmp_path / str(refresh_row["refresh_id"])
        data_dir = write_tables(
            refresh_dir, **TABLES | {"forecast_refreshes": [refresh_row]}
        )
        live.weather_refresh_publish(spark, data_dir, out_dir)
        return [
            read_published(out_dir, "documents/live", kind)
            for kind in ("conditions", "forecast")
        ]

    initial_docs = publish(refresh(1, "2025-07-05 17:00:00.5", PERIODS))
    assert publish(refresh(2, "2025-07-05 18:00", hourly_body="")) == initial_docs
    assert publish(refresh(3, "2025-07-05 17:00", PERIODS)) == initial_docs
    assert [
        docs[0]["refresh_id"] for docs in publish(refresh(4, "2025-07-05 19:00"))
    ] == [4, 4]


def test_dashboard_resumes_after_failure(spark, awkward_dir, out_dir, monkeypatch):
    def raise_os_error(*_):
        raise OSError("disk went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(documents, "similarity", raise_os_error)
        dashboard.dashboard_refresh(spark, awkward_dir, out_dir)
    existing_commits = set(Path(out_dir).rglob("_COMMITTED"))

    monkeypatch.setattr(live, "refresh_conditions", raise_os_error)
    dashboard_df = dashboard.dashboard_refresh(spark, awkward_dir, out_dir)
    [new_commit] = set(Path(out_dir).rglob("_COMMITTED")) - existing_commits
    assert new_commit.parts[-3] == "park_similarity"
    assert_matches_sql(dashboard_df, "dashboard_refresh", awkward_dir)
