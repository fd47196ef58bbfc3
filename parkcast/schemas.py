"""Schemas of the input tables."""

from collections.abc import Mapping

SIDES = ("visiting", "home")

# The daily measures of the weather archive, in Celsius, mm (snow in cm), hours, km/h and degrees.
WEATHER_MEASURES = {
    "weather_code": "int",
    "temperature_2m_max": "double",
    "temperature_2m_min": "double",
    "temperature_2m_mean": "double",
    "apparent_temperature_max": "double",
    "apparent_temperature_min": "double",
    "precipitation_sum": "double",
    "rain_sum": "double",
    "snowfall_sum": "double",
    "precipitation_hours": "double",
    "windspeed_10m_max": "double",
    "windgusts_10m_max": "double",
    "wind_direction_10m_dominant": "int",
}

# The repeating field groups of a game log record, each in file order: per-team box score stats,
# umpire positions, and manager and player roles.
BOX_SCORE = """
    at_bats hits doubles triples home_runs rbi sacrifice_hits sacrifice_flies hit_by_pitch walks
    intentional_walks strikeouts stolen_bases caught_stealing grounded_into_double_plays
    awarded_first_on_catcher_interference left_on_base pitchers_used individual_earned_runs
    team_earned_runs wild_pitches balks putouts assists errors passed_balls double_plays
    triple_plays
""".split()
UMPIRES = "home_plate first_base second_base third_base left_field right_field".split()
PERSON_ROLES = """
    visiting_manager home_manager winning_pitcher losing_pitcher saving_pitcher
    game_winning_rbi_batter visiting_starting_pitcher home_starting_pitcher
""".split()
BATTING_ORDER = range(1, 10)

# The 161 fields of a game log record, in file order.
GAME_LOG_FIELDS = {
    "date": "date",
    "game_number": "int",
    "day_of_week": "string",
    **{
        f"{side}_{field}": data_type
        for side in SIDES
        for field, data_type in (
            ("team", "string"),
            ("league", "string"),
            ("team_game_number", "int"),
        )
    },
    **{f"{side}_score": "int" for side in SIDES},
    "game_length_outs": "int",
    "day_night": "string",
    "completion_info": "string",
    "forfeit_info": "string",
    "protest_info": "string",
    "park_id": "string",
    "attendance": "int",
    "game_time_minutes": "int",
    **{f"{side}_line_score": "string" for side in SIDES},
    **{f"{side}_{stat}": "int" for side in SIDES for stat in BOX_SCORE},
    **{
        f"{position}_umpire_{field}": "string"
        for position in UMPIRES
        for field in ("id", "name")
    },
    **{
        f"{role}_{field}": "string" for role in PERSON_ROLES for field in ("id", "name")
    },
    **{
        f"{side}_starting_player_{slot}_{field}": data_type
        for side in SIDES
        for slot in BATTING_ORDER
        for field, data_type in (
            ("id", "string"),
            ("name", "string"),
            ("position", "int"),
        )
    },
    "additional_info": "string",
    "acquisition_info": "string",
}

INPUT_TABLES = {
    "ballparks": {
        "site_id": "bigint",
        "park_id": "string",
        "name": "string",
        "city": "string",
        "timezone": "string",
        "latitude": "double",
        "longitude": "double",
        "observation_stations": "array<string>",
    },
    "gamestats": {"game_id": "bigint", "site_id": "bigint", **GAME_LOG_FIELDS},
    "gameday_weather": {"site_id": "bigint", "date": "date", **WEATHER_MEASURES},
    "gamelog_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "game_dates": {"site_id": "bigint", "line_no": "bigint", "date": "string"},
    "archive_responses": {
        "response_id": "bigint",
        "site_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "station_observations": {
        "observation_id": "bigint",
        "station_id": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "forecast_refreshes": {
        "refresh_id": "bigint",
        "site_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "forecast_body": "string",
        "hourly_body": "string",
    },
    "forecast_targets": {
        "target_id": "bigint",
        "site_id": "bigint",
        "generated_at": "timestamp_ntz",
        "forecast_date": "string",
        "period_name": "string",
        "summary": "string",
        "high_temperature_f": "int",
        "wind_speed_mph": "int",
        "wind_direction_cardinal": "string",
        "wind_direction_degrees": "int",
    },
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "schema_name": "string",
        "table_name": "string",
        "line": "string",
    },
    "park_orientations": {"site_id": "bigint", "center_field_bearing": "double"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
