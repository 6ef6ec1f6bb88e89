"""Edge-case rows for every raw table, each chosen to exercise a specific rule.

All names, posts and malformed messages here are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

from pacelake.plans.history.session_files import LAP_FILE_HEADER as HEADER
from pacelake.schemas import RAW_TABLES
from tests.support import write_parquet

BASE_TIME = datetime(2024, 5, 5, 23, 30)
BIG = 2**40
NAN = float("nan")


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def epoch_seconds_at(minutes: float) -> int:
    return int((timestamp_at(minutes) - datetime(1970, 1, 1)).total_seconds())


def make_log_rows(values: list, offset_step: int = BIG) -> list[tuple]:
    """Build log rows with non-contiguous offsets that exceed 32 bits and descending timestamps that cross midnight."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        (index * offset_step + 7, *row, timestamp_at(60 - 7 * index))
        for index, row in enumerate(rows)
    ]


CIRCUITS = [
    (3, "ar-1", "Arvo Ring", " Árvo\u00a0", 10.5, 20.25, -7, 14),
    (5, "be-2", "Bel Park", "BEL", None, 30.0, None, 15),
    (8, "be-3", "Old Bel", "Bel", 1.0, 2.0, 3, None),
    (9, "", "Nameless Course", None, 4.0, 5.0, 6, 12),
    (BIG, "árvo", None, "Cor d'Oz", 7.0, 8.0, 9, 12),
]

DRIVERS = [
    (4, 1, "LAT", "Later", "Later Team"),
    (2, 1, "ANA", "Anvé", "Équipe A"),
    (5, 2, 'B,"B', "Borg", "Team B"),
    (6, 3, None, None, None),
    (7, 3, "CEE", "Cee", "Team C"),
    (8, 4, "ANA", "BORG", "Team B"),
    (9, BIG, "BIG", "van Big", ""),
]

_NO_DATES, _NOWHERE = (None,) * 4, (None,) * 3
MEETINGS = [
    *[
        (
            1,
            2024,
            2,
            "Árvo Grand Prix",
            date(2024, 5, 5),
            None,
            None,
            None,
            "ÁRVO ",
            *_NOWHERE,
        )
    ]
    * 2,
    (
        2,
        2024,
        2,
        "Árvo Grand Prix",
        None,
        None,
        date(2024, 9, 1),
        date(2025, 1, 1),
        "bel park",
        1.5,
        None,
        2.5,
    ),
    (3, 2024, None, "Under_Score Prix", *_NO_DATES, "Nowhere", 1.0, None, None),
    (4, 2024, 1, "Late Prix", date(2024, 9, 2), None, None, None, None, *_NOWHERE),
    (5, 2023, 0, "Greatest ConTEST", date(2023, 1, 1), None, None, None, "", *_NOWHERE),
    (6, 2023, 1, None, *_NO_DATES, "Cor d'Oz", 1.0, 2.0, 3.0),
    (7, 2018, 1, "", *_NO_DATES, "Bel", *_NOWHERE),
    (8, 2017, 1, "Early Prix", *_NO_DATES, "Bel", *_NOWHERE),
    (9, 2023, 4, " a/b=c%20: Prix* ", *_NO_DATES, "be-3", *_NOWHERE),
]

TRACK_SESSIONS = [
    *[(10, 1, 2024, "Race", "2024-05-06T01:30:00+02:00")] * 2,
    (11, 1, 2024, "Qualifying", "2024-05-04 12:00:00"),
    (12, 1, 2024, "Race", "2024-05-05 23:30:00"),
    (20, 2, 2024, "Race", "2024-09-02T01:59:59.999999+02:00"),
    (21, 2, 2024, "Qualifying", "2024-09-01T23:00:00-01:00"),
    (30, 3, 2024, "Race", "2024-06-01T10:00:00Z"),
    (31, 3, 2024, "Qualifying", "2024-02-30 10:00:00"),
    (40, 4, 2024, "Race", None),
    (41, 4, 2024, "race", "TBC"),
    (42, 4, 2024, None, "2024-09-02"),
    (50, 99, 2024, "Race", "2024-07-01 10:00:00"),
    (70, 7, 2018, "Race", "2018-07-01 10:00:00"),
    (BIG, 9, 2023, "Race", "2023-07-01 10:00:00"),
]


def _make_laps() -> list[tuple]:
    rows = []
    for session in (10, 12, 20, 30, 40, 41, 42, 50, 70, BIG, 999):
        for index, car in enumerate((1, 2, 3, 4, 77, BIG)):
            for lap in range(1, 9 - (index + session) % 3):
                stint, pit_out = (
                    (1, None) if lap < 5 else (2, "12:00" if lap == 5 else "")
                )
                lap_time_ms = 90_000 + 37 * lap * index + session % 7
                compound = ["SOFT", "ALL", "", None, "soft", 'H,"X'][
                    (index + stint) % 6
                ]
                position = (index + lap + session) % 6
                tyres = (compound, lap, lap < 5)
                rows.append(
                    (
                        session,
                        car,
                        lap,
                        timestamp_at(15 * lap - 15),
                        lap_time_ms,
                        position,
                        pit_out,
                        stint,
                        "1",
                        *tyres,
                    )
                )
    rows += [
        (10, 1, 2, None, None, None, None, None, None, None, None, None),
        (10, 2, 3, timestamp_at(60), 0, -1, "", 1, "12", "WET", 3, None),
        (
            10,
            4,
            3,
            timestamp_at(60) + timedelta(microseconds=1),
            5,
            1,
            None,
            1,
            "1",
            "HARD",
            2,
            True,
        ),
        (20, 1, 3, timestamp_at(0), -1500, 2, None, None, "1", None, 3, False),
        (20, 89, -(2**31), None, 1, -(2**31), None, None, None, None, None, None),
        (20, 88, 1, None, 2**31 - 1, None, None, None, "4,5", None, None, None),
    ]
    return [
        (index * 3 + (BIG if index > 100 else 0), *row)
        for index, row in enumerate(rows)
    ]


PIT_STOPS = [
    (1, 10, 1, 5, 21.0),
    (BIG, 10, 1, 5, None),
    (5, 10, 1, 5, 22.0625),
    (6, 10, 2, 5, 20.5),
    (7, 10, 4, 5, 1800.0),
    (8, 12, 1, 5, 20.5),
    (9, 10, 3, 5, 19.0),
    (10, 10, 2, None, 1.0),
    (11, 41, 2, 5, 2.0),
    (12, BIG, BIG, 400, 0.0),
]

_LAP_FILE = "\r\n".join(
    [
        HEADER,
        "ANA,1,90.5,1,1,SOFT,1,True",
        "ANA,1,90.5,1,1,SOFT,1,True",
        "ANA,2.0, 9.1e1 ,,x,ALL,nan,FALSE,extra",
        "ana,3,+.5,1,1,,1, true",
        '"Borg, ""Jr.""",1,"88.",1,2,"S,X"',
        '"Stray"quote,1,87,1,2,"NEVER CLOSED,1,True',
        "Driver X,1,90.5,1,1,HARD",
        ",1,0,1,1,HARD,,",
        " tab\there\\ ,1,-3,1,1, HARD ",
        "#car\rriage,1,95,1,1,HARD",
        "huge,1,1e39,1,1,HARD",
        "x" * 256 + ",1,80,1,1,HARD",
        "",
        " ",
        HEADER,
        "ANA,4,91.0,1,1",
        *[
            f"ANA,5,{invalid_time},1,1,SOFT,1,True"
            for invalid_time in (
                "",
                "nan",
                "inf",
                "1_000",
                "1.5f",
                "0x1p3",
                "1e999",
                "１２",
            )
        ],
    ]
)
_RESULT_FILE = "\n".join(
    [
        "driver,position,time",
        "Anvé,1,1:29.876",
        "Anvé,1,1:29.876",
        '"Borg, Jr.",NC, 2 : 5e0 ,extra',
        ",,0:1",
        "Cee,3,88.412",
        "Cee,3,1:04:09.7",
        "Cee,3,x:41",
        "Cee,3",
        "",
        "ANA,1,70.0,1,1,SOFT",
    ]
)
SESSION_MESSAGES = make_log_rows(
    [
        (
            "2024_Árvo Grand Prix_R",
            f"{HEADER}\nANA,1,90.5,1,1,SOFT,1,True\nGONE,1,1.0,1,1,WET,1,True\n",
        ),
        (
            "2024_Árvo Grand Prix_Q",
            "ANA,1,80,1,1,SOFT\nDriver X,1,80,1,1,SOFT\nSOLO,1,79,1,1,SOFT\nana,1,0,1,1,SOFT\r",
        ),
        ("2023_ a/b=c%20: Prix* _R", "OLD,1,60,1,1,SOFT\n"),
        (None, "no key"),
        ("2024_Árvo Grand Prix_R", _LAP_FILE),
        ("2024_Two", "x"),
        ("2024__R", "x"),
        ("2024_Under_Score Prix_R", _LAP_FILE),
        ("0007_.._race", _RESULT_FILE),
        ("2024_" + "é" * 200 + "_R", "LONG,1,70,1,1,SOFT\n\n"),
        ("2024_line\nbreak_R", "\n"),
        ("2023_ a/b=c%20: Prix* _R", ""),
        ("2023_ a/b=c%20: Prix* _Q", HEADER),
        ("2022_Results_race", "driver,position,time\r\nAnvé,1,1:00\r\n"),
        ("2022_NotResults_race", "driver,position,time,more\nAnvé,1,1:00"),
        ("2024_Árvo Grand Prix_R", _LAP_FILE),
        ("2024_Árvo Grand Prix_R", None),
        (None, None),
    ]
)


def make_lap_event(lap_id: object = "2024_10_1_1", **overrides: object) -> str:
    event = {
        "id": lap_id,
        "race": "Árvo_2024",
        "date": "2024-05-05",
        "circuit": "Árvo",
        "latitude": 10.5,
        "longitude": 20,
        "altitude": -7,
        "driver": "ANA",
        "carNumber": 1,
        "constructor": "Équipe A",
        "lapNumber": 1,
        "lapPosition": 3,
        "pitStop": 0,
        "pitCount": 1,
        "pitTime_ms": 0,
        "lapTime_ms": 90000,
        "timestamp": "2024-05-05T23:31:00",
    }
    return json.dumps(event | overrides)


MALFORMED_PAYLOADS = [
    None,
    "",
    "upstream timed out",
    "[]",
    "null",
    "7",
    '[{"id": "a"}]',
    '{"id": "cut',
    "{'id': 'a'}",
    '{"id": "a"} x',
    "{}{}",
    "{},{}",
    '{}],"closed":true}',
]

LAP_MESSAGES = make_log_rows(
    [
        make_lap_event(lapTime_ms=0),
        make_lap_event("2024_10_1_2", lapNumber=2, pitStop=1, pitTime_ms=22062.5),
        make_lap_event(
            "2024_10_9_1",
            driver="NEW",
            constructor="Team B",
            race="Unseen_2024",
            latitude=-80,
        ),
        make_lap_event("2024_10_3_1", driver=None, lapPosition=-1),
        *MALFORMED_PAYLOADS,
        " {} ",
        make_lap_event(None, driver="NOID"),
        make_lap_event(),
        make_lap_event(
            "2024_10_1_3",
            lapNumber=2,
            lapPosition=None,
            lapTime_ms="n/a",
            sectors=[1, {"a": 2}],
        ),
        make_lap_event(
            "2024_10_2_1",
            driver="ana",
            carNumber=BIG,
            lapTime_ms=0.5,
            altitude="high",
            pitCount=[1],
        ),
        make_lap_event(
            "odd", circuit={"a": [1, True]}, driver=44, constructor=False, longitude=1e3
        ),
        make_lap_event("___", lapNumber=-1),
        make_lap_event("2024_10_3_1", driver=None, lapNumber=None),
        make_lap_event(pitTime_ms=0.0, timestamp="later"),
        make_lap_event(pitTime_ms=-0.0),
    ]
)


def _make_training_laps() -> list[tuple]:
    entries = [
        ("train", 1, "Árvo", "ANA", "Équipe A"),
        ("train", 1, "Árvo", "ana", "Team B"),
        ("train", 2, "Bel", "ANA", "Team B"),
        ("train", 3, "", "\U0001f3c1", None),
        ("train", 3, None, "Ａ", "Team B"),
        ("train", 3, "Bel", None, "Team B"),
        ("test", 1, "Árvo", "ANA", "Team C"),
        ("test", BIG, "Elsewhere", "ZED", "Team B"),
        ("test", 4, None, "ANA", "Équipe A"),
        ("spare", 5, "Spare", "ANA", "Équipe A"),
    ]
    rows = []
    for entry_index, (split, race_id, circuit, driver, team) in enumerate(entries):
        for lap in (9, 1, 2, 3, 3, None, 5, 6, 8):
            row_index = len(rows)
            rows.append(
                (
                    row_index * BIG,
                    split,
                    race_id,
                    None if row_index % 5 == 0 else "2024-05-05",
                    "12:00:00",
                    circuit and f'{circuit}, "2024"\\',
                    circuit,
                    10.5,
                    None if split == "train" else 3.0,
                    [-7.0, NAN, None, 0.0][row_index % 4],
                    driver,
                    entry_index,
                    team,
                    NAN if row_index % 7 == 0 else 5.5 + entry_index,
                    4.0 - entry_index,
                    lap,
                    (row_index % 5 - 1) or None,
                    row_index % 2,
                    1,
                    1000.0 * (row_index % 3),
                    (
                        None
                        if row_index % 11 == 0
                        else 80_000 + 3_000 * entry_index + 10 * row_index
                    ),
                )
            )
    return rows


_TEXTS = [
    "Great, GREAT start by Anvé and borg_x! #ÁrvoGP",
    "awful slow day for the team, great https://x.example/a?b awwww!",
    "qué carrera de Borg @Anvé_99 @ www",
    None,
    " \u3000\x1c ",
    "ok",
    "1\ufe0f\u20e3 #\u20e3 2@x\u20e3 ½ e\u0301 \U0001f3c1 HTTP://LOUD",
    'line\r\nbreak\rand\n"quotes", back\\slash\\',
    "a" * 993 + " perfectly terrible boring Borg",
    "今日のレースは最高 привет",
    "greatest poor2poor",
    "... !!!",
]
_DATES = [
    "2024-05-05 23:30:00",
    "2024-05-05T21:30:00Z",
    "2024-05-06T03:29:59.999999+02:00",
    "2024-05-06 01:30:00",
    None,
    "2024-05-06 01:30:02.5",
    "2024-05-06 01:30:04",
    "2024-13-01 00:00:00",
    "2024-05-05 21:29:59",
    "1969-12-31 23:59:59.5",
    "2024-05-05 24:00:00",
    " 2024-05-05 23:30:00",
]
_TAGS = [
    "ÁrvoGP, árvogp,,X",
    "\u00a0árvogp\x1f",
    "ÁRVOGP,['x']",
    "árvogp",
    "",
    None,
    ",",
    "x",
    "árvogp",
    ",".join("abcdefghijkl"),
]
_COUNTS = [
    "47.8",
    "1e3",
    "-3.7",
    " 31 ",
    "1,204",
    "nan",
    None,
    "9900000000",
    str(2**63),
    str(-(2**63)),
]
_FOLLOWERS = [2**31 - 1, BIG, "many", 4.5, 7]
_AUTHORS = ["ann", "Ann", "", None]
_FLAGS = ["True", "TRUE", " True", "1", None, "False", "true\n"]


def _cycle(values: list, index: int):
    return values[index % len(values)]


FAN_POSTS = [
    (
        index * BIG - 3,
        _cycle(_AUTHORS, index),
        " padded ",
        _cycle(_TEXTS, index + 7),
        "2010-01-01 00:00:00",
        _cycle(_COUNTS, index),
        _cycle(_COUNTS, index + 1),
        "",
        _cycle(_FLAGS, index),
        _cycle(_DATES, index),
        _cycle(_TEXTS, index),
        _cycle(_TAGS, index),
        "#app",
        _cycle(_FLAGS, index + 1),
        _cycle(
            ["en", "en", "es", "de", None, "es", None, "en", "en", "ja", "fr", "it"],
            index,
        ),
        _cycle(["positive", "negative", None, "neutral", "mixed"], index),
    )
    for index in range(26)
]


def make_post_event(
    text: str | None = "great race",
    posted_at: str | None = _DATES[0],
    tags: object = ("x",),
    **user_overrides,
) -> str:
    profile = {
        "name": "ann",
        "location": "Árvo",
        "description": "",
        "created": "2010-01-01 00:00:00",
        "followers": 10,
        "friends": 2,
        "favourites": 3,
        "verified": True,
    }
    post = {
        "date": posted_at,
        "text": text,
        "hashtags": tags,
        "source": "app",
        "is_retweet": text is None,
    }
    return json.dumps(
        {
            "user": profile | user_overrides,
            "tweet": post,
            "metadata": {"processed_at": "2024-05-05T23:31:00.25"},
        }
    )


POST_MESSAGES = make_log_rows(
    [
        make_post_event(),
        *[
            make_post_event(
                text,
                posted_at,
                name=_cycle(_AUTHORS, index),
                followers=_cycle(_FOLLOWERS, index),
            )
            for index, (text, posted_at) in enumerate(zip(_TEXTS, _DATES))
        ],
        *MALFORMED_PAYLOADS,
        "{}",
        make_post_event(
            "qué carrera de Borg",
            tags=[" X ", None, "", "x", 5],
            verified="yes",
            created="yesterday",
        ),
        make_post_event("qué carrera de Borg", tags=None, location=None, friends=None),
        make_post_event("unheard words", tags="x,y"),
        '{"user": [1, {"name": "x"}], "tweet": {"text": "slow", "poll": {"votes": 1}}}',
        make_post_event(),
    ]
)


def make_weather_period(
    minutes: float | None,
    temp: object = 290.0,
    condition: object = "Clear",
    **extra_fields: object,
) -> dict:
    weather = [{"main": condition}] if isinstance(condition, str) else condition
    body = {
        "main": {"temp": temp, "humidity": 50},
        "wind": {"speed": 7.0},
        "weather": weather,
        **extra_fields,
    }
    return body if minutes is None else {"dt": epoch_seconds_at(minutes), **body}


def _make_hourly_reading(minutes: float, temp: float | None, condition: str) -> dict:
    return {
        "dt": epoch_seconds_at(minutes),
        "temp": temp,
        "pressure": 1000,
        "wind_speed": 3.5,
        "weather": [{"main": condition}],
    }


_WEATHER_RESPONSES = [
    (0, "árvo", "current", make_weather_period(0)),
    (
        0,
        " ÁRVO",
        "current",
        make_weather_period(
            0,
            291.0,
            [{"main": "Mist"}, None, {"main": "Rain"}],
            alerts=[{"event": "Wind"}],
        ),
    ),
    (0, " Current", "current", make_weather_period(80, None, "rain")),
    (
        0,
        "árvo",
        "current",
        make_weather_period(90, 280.0, [], data_type="theirs", circuit_coords=1),
    ),
    (
        0,
        "bel",
        "current",
        make_weather_period(20, "warm", [7], list=[make_weather_period(0)]),
    ),
    (0, "bel", "current", {"dt": 1.5}),
    (0, "bel", "current", {}),
    (0, "atlantis", "current", make_weather_period(0)),
    (0, "bel", "radar", make_weather_period(0)),
    (
        -1440,
        "árvo",
        "forecast",
        {
            "list": [
                make_weather_period(0, 288.0, pop=0.5),
                5,
                None,
                make_weather_period(None),
                make_weather_period(10, 289.0),
                {},
            ]
        },
    ),
    (
        -1439,
        "current",
        "forecast",
        {
            "list": [
                make_weather_period(0, 287.0, "Rain", pop=0.49),
                make_weather_period(0, 286.0),
                make_weather_period(95, pop=1),
            ]
        },
    ),
    (
        -3000,
        "árvo",
        "forecast",
        {"list": [make_weather_period(0, 200.0), make_weather_period(500, 201.0)]},
    ),
    (
        5,
        "árvo",
        "forecast",
        {
            "list": [
                make_weather_period(4, 300.0),
                make_weather_period(5, None),
                make_weather_period(6, 301.0, None),
            ]
        },
    ),
    (0, "árvo", "forecast", {"list": []}),
    (0, "árvo", "forecast", {"cod": "200", "dt": 5}),
    (0, "árvo", "forecast", {"list": {"dt": 5}}),
    (
        1440,
        "árvo",
        "historical",
        {
            "current": _make_hourly_reading(0, 292.0, "Clear"),
            "hourly": [_make_hourly_reading(0, 293.0, "Clouds"), {}],
        },
    ),
    (
        1440,
        "cor d'oz",
        "historical",
        {"hourly": ["x", _make_hourly_reading(30, None, "Rain")]},
    ),
    (
        1440,
        "bel",
        "historical",
        {"current": _make_hourly_reading(29, 270.0, "Rain"), "hourly": 3},
    ),
]
_POLLS = [(*poll, json.dumps(body)) for *poll, body in _WEATHER_RESPONSES] + [
    (0, "bel", "current", text) for text in MALFORMED_PAYLOADS
]
WEATHER_PAYLOADS = [
    (index * BIG, timestamp_at(minutes), *response)
    for index, (minutes, *response) in enumerate(_POLLS)
]

EDGE_CASE_ROWS = {
    "circuits": CIRCUITS,
    "drivers": DRIVERS,
    "meetings": MEETINGS,
    "track_sessions": TRACK_SESSIONS,
    "laps": _make_laps(),
    "pit_stops": PIT_STOPS,
    "training_laps": _make_training_laps(),
    "fan_posts": FAN_POSTS,
    "session_messages": SESSION_MESSAGES,
    "lap_messages": LAP_MESSAGES,
    "post_messages": POST_MESSAGES,
    "weather_payloads": WEATHER_PAYLOADS,
}


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write all raw tables in reverse row order and return the directory. Tables not in ``rows_by_table`` are empty."""
    for name, schema in RAW_TABLES.items():
        write_parquet(
            data_dir / f"{name}.parquet", rows_by_table.get(name, [])[::-1], schema
        )
    return str(data_dir)
