"""Synthetic input tables with deliberately malformed and edge-case data.

Values are drawn from small sets, so duplicate keys, ties and boundary values are common.
Timestamps cluster around the spring DST transition and a month boundary.
"""

import random
from datetime import date, datetime, timedelta, timezone

from parkcast.schemas import BATTING_ORDER, SIDES, WEATHER_MEASURES
from tests import support

ZONES = [
    "America/St_Johns",
    "Pacific/Guam",
    "America/New_York",
    "Asia/Kathmandu",
    "UTC",
]
SITES = [1, 1, 1, 2, 2, 3, 4, 5, 99]
STATIONS = ["S1", "S1", "S2", "S3", "s1"]
STARTS = [datetime(2025, 3, 8, 20), datetime(2025, 6, 30, 16)]
BAD_BODIES = [
    None,
    "",
    " ",
    "<html>Busy</html>",
    '{"status": 500}',
    "[]",
    "null",
    '{"properties": {',
]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-03-09T24:00:00Z",
    "2025-03-09T02:30:00",
]
BEARINGS = [0, 1, 11, 12, 22, 23, 112, 180, 202, 224, 225, 292, 337, 338, 359, 360]
CELSIUS = [12.8, 15.0, 17.2, 17.8, 20.0, 22.2, 22.8, 22.9, 25.0, 28.9, -17.8, -20.5]
KMH = [0.0, 8.0, 8.1, 16.1, 24.1, 24.3, 32.2, 90.0]
LINE_SCORES = [
    "000100200",
    "0(10)01x",
    "x",
    "",
    "10?",
    "00000000012",
    "(0)",
    "1X",
    "()",
    None,
]


def tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        "ballparks": _park_rows(),
        "gamestats": [rng.game(game_id) for game_id in rng.sample(range(5000), 500)],
        "gameday_weather": rng.weather(),
        "gamelog_lines": [
            row
            for file_name in ("b.txt", "B_fix.txt", "a.txt")
            for row in support.make_line_rows(
                file_name, rng.with_repeats(rng.log_line, 50)
            )
        ],
        "game_dates": [
            {"site_id": rng.choice(SITES), "line_no": line_no, "date": rng.date_text()}
            for line_no in range(2, 120)
        ],
        "archive_responses": [
            rng.archive_response(response_id) for response_id in range(90)
        ],
        "station_observations": [
            row
            for observation_id in rng.sample(range(9000), 700)
            for row in [rng.observation(observation_id)] * rng.choice([1, 1, 1, 3])
        ],
        "forecast_refreshes": [rng.refresh(i) for i in rng.sample(range(900), 160)],
        "forecast_targets": [rng.target(target_id) for target_id in range(120)],
        "csv_lines": _csv_line_rows(),
        "park_orientations": [
            {"site_id": site_id, "center_field_bearing": bearing}
            for site_id, bearing in [
                (1, 201.3),
                (2, 360.0),
                (3, None),
                (99, 0.0),
                (77, 45.0),
            ]
        ],
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def pick(self, options):
        return self.maybe(self.choice(options))

    def with_repeats(self, factory, count: int) -> list:
        return self.choices([factory() for _ in range(count)], k=count)

    def day(self) -> date:
        start = date(
            self.choice([2019, 2021, 2022, 2024]), self.choice([1, 6, 6, 7]), 20
        )
        return start + timedelta(self.choice([0, 1, 2, 7, 8, 10, 11, 15, 29, 30]))

    def new_day(self) -> date:
        return self.choice(
            [*(start.date() for start in STARTS), date(2024, 6, 20)]
        ) + timedelta(self.randrange(3))

    def moment(self) -> datetime:
        offset = timedelta(
            minutes=30 * self.randrange(70), seconds=self.choice([0, 0, 0, 1, -1])
        )
        return self.choice(STARTS) + offset

    def time_text(self, ts: datetime) -> str | None:
        if self.random() < 0.08:
            return self.choice(BAD_TIMES)
        offset = timedelta(minutes=self.choice([0, 0, -210, -30, 345, 600]))
        text = (ts + offset).replace(tzinfo=timezone(offset)).isoformat()
        return text.replace("+00:00", self.choice(["Z", "+00:00"]))

    def date_text(self) -> str | None:
        day = self.new_day()
        variants = [
            f"{day}",
            f" {day:%Y/%m/%d} ",
            f"{day.year}/{day.month}/{day.day}",
            f"{day:%Y/%m-%d}",
        ]
        return self.choice(
            [f"{day:%Y/%m/%d}"] * 14 + variants + [None, "", "TBD", "2025/02/30"]
        )

    def damaged(self, body: str) -> str | None:
        if self.random() < 0.1:
            return self.choice(
                [*BAD_BODIES, body[:-1], body[: len(body) // 2], body + " and more"]
            )
        return body

    def game(self, game_id: int) -> dict:
        site_id = self.pick(SITES)
        row = {
            "game_id": game_id,
            "site_id": site_id,
            "date": self.maybe(self.day()),
            "game_number": self.pick([0, 0, 1, 2]),
            "day_night": self.pick("DNdn?"),
            "attendance": self.pick([0, 900, 31000]),
            "game_time_minutes": self.maybe(self.randrange(120, 240)),
        }
        for side in SIDES:
            row[f"{side}_team"] = self.pick([f"T{site_id}", "T1", "t1", "a=b"])
            row[f"{side}_score"] = self.maybe(self.choice([0, 1, 3, 3, 5, 11]), 0.03)
            row[f"{side}_home_runs"] = self.maybe(self.randrange(4), 0.03)
            row[f"{side}_line_score"] = self.choice(LINE_SCORES)
            row[f"{side}_starting_pitcher_id"] = self.pick(["p1", "p2", "P1"])
            for slot in BATTING_ORDER:
                row[f"{side}_starting_player_{slot}_id"] = self.pick(
                    ["p1", "b1", "b2", "b3", ""]
                )
        return row

    def measure(self, name: str):
        if name == "weather_code":
            return self.pick([0, 3, 4, 61, 99])
        if name == "wind_direction_10m_dominant":
            return self.pick(BEARINGS)
        return self.pick(
            CELSIUS if "temp" in name else KMH if "wind" in name else [0.0, 0.1, 7.5]
        )

    def weather(self) -> list[dict]:
        rows = []
        for site, day in sorted(
            {(self.choice(SITES), self.day()) for _ in range(1200)}
        ):
            measures = {name: self.measure(name) for name in WEATHER_MEASURES}
            rows += [{"site_id": site, "date": day, **measures}] * self.choice(
                [1] * 9 + [2, 2, 12]
            )
        return self.sample(rows, len(rows))

    def target(self, target_id: int) -> dict:
        return support.target(
            target_id,
            self.pick([0, 59, 63, 68, 68, 73, 150, -40]),
            self.pick([0, 5, 10, 10, 15, 120]),
            self.pick(BEARINGS),
            self.choice([*SITES, 7]),
            generated_at=(ts := self.moment()),
            forecast_date=f"{ts:%Y-%m-%dT%H}:00:00-05:00" if target_id % 9 else "soon",
        )

    def log_line(self) -> str:
        if self.random() < 0.06:
            return self.choice(["", "   "])
        count_values = [
            0,
            1,
            4,
            12,
            12,
            7,
            "007",
            "-2",
            "+3",
            "1.0",
            " 5",
            "NULL",
            "x",
            2**31,
        ]
        site_id = self.choice(SITES)
        return support.make_game_log_line(
            self.choice([161] * 12 + [3, 19, 160, 162, 170]),
            date=self.date_text() or "",
            game_number=self.choice([0, 0, 0, 1, "NULL"]),
            home_team=self.choice([f"T{site_id}", f"T{site_id}", "T1", ""]),
            visiting_team=self.choice(['The "A", Team', "back\\", "é"]),
            park_id=self.choice([f"PRK{site_id:02d}"] * 6 + ["prk01"]),
            home_line_score=self.choice(["010", "00x"]),
            game_time_minutes=self.choice([150, 171, 200, ""]),
            **{
                f"{side}_{name}": self.choice(count_values)
                for side in SIDES
                for name in ("score", "home_runs")
            },
        )

    def archive_response(self, response_id: int) -> dict:
        days = [str(self.new_day()) for _ in range(self.randrange(6))]
        arrays = {
            name: [self.measure(name) for _ in range(len(days) + 1)]
            for name in WEATHER_MEASURES
        }
        if self.random() < 0.7:
            fixed_keys = (
                "temperature_2m_mean",
                "windspeed_10m_max",
                "wind_direction_10m_dominant",
            )
            arrays |= dict.fromkeys(
                fixed_keys, [self.choice([20, 20, None])] * len(days)
            )
        if self.random() < 0.3:
            incomplete_key = self.choice(["rain_sum", "wind_direction_10m_dominant"])
            arrays[incomplete_key] = self.choice([None, [1]])
        fetched_at = datetime(2025, 8, 1) + timedelta(minutes=20 * self.randrange(12))
        row = support.archive_response(
            response_id, str(fetched_at), days, self.choice(SITES), **arrays
        )
        return row | {"body": self.damaged(row["body"])}

    def observation(self, observation_id: int) -> dict:
        ts = self.moment()
        row = support.observation(
            observation_id,
            self.time_text(ts),
            self.choice(STATIONS),
            fetched_at=ts + timedelta(minutes=self.choice([0, 60, 61, 4000])),
            textDescription=self.pick(["", "Fog, then sun"]),
            temperature=self.pick([2.5, 7.2, 7.5, 12.5, 20.0, 29.2, 32.5, 33.0]),
            heatIndex=self.choice([None, None, -17.8, 32.2, 35.0, 38.0]),
            windChill=self.choice([None, None, -17.8, 1.0]),
            relativeHumidity=self.pick([30.0, 65.5, 66.5, 80.5, 81.0]),
            windSpeed=self.pick(KMH),
            windDirection=self.pick(
                [0, 22.5, 67.5, 101.25, 112.5, 123.75, 202.5, 281.25, 360]
            ),
        )
        return row | {"body": self.damaged(row["body"])}

    def refresh(self, refresh_id: int) -> dict:
        ts = self.moment()
        periods = [
            support.period(
                self.time_text(
                    ts + timedelta(hours=self.choice([-30, -3, 0, 6, 12, 24, 48]))
                ),
                self.pick([0, 63, 68, 68, 73, 91]),
                self.pick([True, True, False]),
                name=self.pick(["Today", ""]),
                shortForecast=self.pick(["Sunny", ""]),
                windSpeed=self.pick(
                    ["10 mph", "5 to 10 mph", "10 to 15 mph", "7.5 mph", "Calm", "0"]
                ),
                windDirection=self.pick(
                    ["N", "NNW", " ssw\t", "SSW", "NNE", "VAR", "", "S W"]
                ),
            )
            for _ in range(self.randrange(9))
        ]
        hourly = [
            {
                "startTime": self.time_text(ts + timedelta(hours=hour_offset)),
                "shortForecast": self.pick(["Drizzle", ""]),
                "probabilityOfPrecipitation": self.maybe(
                    {"value": self.pick([0, 30.5, 31, 60.5, 61.5, 99])}
                ),
            }
            for hour_offset in range(self.randrange(9))
        ]
        fetched_at = ts + timedelta(microseconds=self.choice([0, 0, 1, 999999]))
        row = support.refresh(
            refresh_id, str(fetched_at), periods, hourly, self.choice(SITES)
        )
        return row | {
            name: self.damaged(row[name]) for name in ("forecast_body", "hourly_body")
        }


def _park_rows() -> list[dict]:
    stations = [("S1", "S2"), ("S2//", "S1"), ("SILENT", "S3", "S1"), ("S1",), ()]
    parks = [
        support.park(site_id, *station_ids, timezone=zone)
        for site_id, (zone, station_ids) in enumerate(zip(ZONES, stations), start=1)
    ]
    return [
        *parks,
        support.park(6) | {"observation_stations": None, "park_id": "PRK01"},
    ]


def _csv_line_rows() -> list[dict]:
    header = (
        'Game Date,"Temp, F",a,A,a_2,,%%,2B,Humidity,scan DateTime,precip,windspeed'
    )
    return [
        *support.make_csv_line_rows(
            "raw",
            "mixed",
            header,
            f'2024/1/5,1.005,1,true,010,,"""",-0,50,2024-01-05 3:4,0,{2**63 - 1}',
            f' 2024-02-29 ,1.015,2,FALSE,5,"",a\\,7,51.5,2024/01/05 23:59:60,0.5,{2**63}',
            '2024/02-01,NULL,x,"NULL",6,,"a,b",+1,,2024-01-05T03:04:00,,1',
        ),
        *support.make_csv_line_rows(
            "raw",
            "mixed",
            header,
            "2023-02-29,,3,,7,,,1,49,2025-03-09 02:30:00,-1,2",
            part=1,
        ),
        *support.make_csv_line_rows(
            "zeta", "clock", "timestamp,temp,precip", "2024/12/31 23:59,warm,1", "0,,"
        ),
        *support.make_csv_line_rows(
            "alpha", "clock", "date,attempts,precip", "20240105,3,true", "20240106,4,"
        ),
        *support.make_csv_line_rows("main", "only header", "Due Date,Precip,humidity"),
        *support.make_csv_line_rows(
            "analytics", "../One.Column", "humidity_alarm", "1", "", "0"
        ),
    ]
