"""Small edge-case tables. All values, including the corrupted ones, are synthetic test data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import DAY, HOUR, LOG_ARROW_SCHEMA, MINUTE, T0, row

HOT_KEY_PLAYER = 7
PLAYERS = [None, -4, 0, 2**62, *range(1, 25)]
TEXTS = [None, "", " pad ", 'a,"b"\\', "two\r\nlines\t", "玩家", "ß😀", "[1]"]
TEXTS += [
    '{"map":"雾岛","ping":50}',
    '{"ping": 7, "map": "\\u96fe\\u5c9b"}',
    '{"map":"雾岛","pi',
]

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
SCHEMAS = {
    "common_log": LOG_ARROW_SCHEMA,
    "log_dump_lines": pa.schema(
        {"line_id": _LONG, "file_name": _TEXT, "raw_line": _TEXT}
    ),
    "player_profiles": pa.schema(
        {
            "player_uid": _LONG,
            **dict.fromkeys(["nickname", "channel", "platform", "test_group"], _TEXT),
        }
    ),
    "log_types": pa.schema({"logtype": _LONG, "type_name": _TEXT, "category": _TEXT}),
    "funnel_rules": pa.schema(
        {"funnel": _TEXT, "logtype": _LONG, "step_index": _INT, "cancel_to": _INT}
    ),
    "run_requests": pa.schema(
        {"request_id": _LONG, "start_date": _TEXT, "time_zone": _TEXT}
    ),
    "events": pa.schema(
        {
            "ts": pa.timestamp("us"),
            "user_id": _LONG,
            "event_type": _TEXT,
            "props": _TEXT,
        }
    ),
}

_GAME_STEP_CODES = [(1,), (2, 3), (4, 5), (8,), (9,)]
_OTHER_CODES = [None, -1, 0, 1, 4, 6, 6, 6, 7, 9, 2001, 2010, 2010, 3001, 2**32 + 1]
_EVENT_GAPS_MS = [
    0,
    0,
    0,
    1,
    900,
    5000,
    2 * MINUTE,
    2 * MINUTE + 1,
    30 * MINUTE,
    30 * MINUTE + 1,
]
_ARRIVAL_LAGS_MS = [-MINUTE, 0, 700, 700, 700, HOUR, HOUR + 1, DAY]
_DAY_OFFSETS = [-2, 0, 0, 0, 1, 2, 4, 5, 6]


def make_edge_case_log(seed=1):
    """Generate sessions near midnight and thresholds, with nulls, ties, duplicates and a hot key."""
    rng = random.Random(seed)
    rows = []

    def add_event(player, time_ms, code):
        stored_ms = (
            time_ms if time_ms and time_ms > T0 - 9 * DAY else T0
        ) + rng.choice(_ARRIVAL_LAGS_MS)
        device_id = (
            rng.choice([None, "", f"d{rng.randrange(150)}"]) if code == 2001 else None
        )
        payload = {
            "extra": rng.choice(TEXTS),
            "device_id": device_id,
            "stored_ms": stored_ms,
        }
        rows.append(row(player, time_ms, code, len(rows) - rng.randrange(3), **payload))

    for _ in range(130):
        player = HOT_KEY_PLAYER if rng.random() < 0.33 else rng.choice(PLAYERS)
        time_ms = (
            T0
            + rng.choice(_DAY_OFFSETS) * DAY
            + rng.choice([-MINUTE, -1, 0, rng.randrange(DAY)])
        )
        for step in range(rng.randrange(1, 13)):
            add_event(
                player,
                time_ms,
                rng.choice(_GAME_STEP_CODES[step % len(_GAME_STEP_CODES)]),
            )
            time_ms += rng.choice(_EVENT_GAPS_MS)
            while rng.random() < 0.35:
                add_event(player, time_ms, rng.choice(_OTHER_CODES))
    for player, time_ms in enumerate(
        [T0 - 1, T0, T0 + DAY - 1, T0 + 3 * DAY, T0 + 3 * DAY + 1], 30
    ):
        add_event(player, time_ms, 1)
        add_event(player, time_ms, 2010)
    for player, delay_ms in enumerate([-1, 0, DAY, DAY + 1], 40):
        add_event(player, T0 + HOUR, 2010)
        add_event(player, T0 + HOUR + delay_ms, 9)
    for time_ms in (None, 0, -1, -DAY, -DAY - 1, T0 // 1000):
        for code in (1, 2, 2010, None):
            add_event(rng.choice(PLAYERS), time_ms, code)

    duplicates = [dict(r) for r in rng.sample(rows, 60)]
    for duplicate in duplicates[:30]:
        duplicate.update(
            stored_ms=duplicate["stored_ms"] + rng.choice([0, DAY]),
            extra=rng.choice(TEXTS),
        )
    rows += duplicates + [row(HOT_KEY_PLAYER, T0 + 5, 8)] * 40
    rng.shuffle(rows)
    return rows


def _make_dump_lines(log):
    def to_tsv_line(record):
        values = [
            record["time_ms"],
            record["player_uid"],
            "from dump",
            record["logtype"],
            record["event_id"],
        ]
        return "\t".join("\\N" if value is None else str(value) for value in values)

    numbers = [
        "",
        " 5",
        "5 ",
        "+5",
        "-",
        "-0",
        "007",
        "1.0",
        "1e3",
        "１２",
        "5\n",
        "\\n",
        "\\N",
    ]
    numbers += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        "0" * 30 + "1",
    ]
    lines = [to_tsv_line(r) for r in log[:80]] + [
        to_tsv_line({**r, "event_id": -9}) for r in log[:40]
    ] * 2
    lines += [f"{T0}\t{number}\tx\t1\t{n}" for n, number in enumerate(numbers)]
    extreme_timestamps = [
        2**63 - 1,
        -(2**63),
        T0 * 1000,
        T0 * 100_000,
        -T0 * 100,
        -T0 * 100_000,
    ]
    lines += [f"{time_ms}\t1\tx\t1\t1" for time_ms in extreme_timestamps]
    lines += [None, "", "\t\t\t\t", "1\t2\t3\t4", "1\t2\t3\t4\t5\t"]
    lines += ["1\t2\t\t4\t5", "1\t2\tb\t4\t5"]
    lines += [
        "1\t2\t3\t4\t\\N",
        "x\t2\t3\t4\t\\N",
        '\\N\t\\N\t "q\\ \t\\N\t6',
        "1\t2\t\\N\t4\t7",
    ]
    return [(n, f"gate{n % 3}.tsv", text) for n, text in enumerate(lines)]


def _make_profiles():
    rng = random.Random(2)
    channels = [None, "", "organic", " Organic ", "青禾商店", "ß"]
    return [
        (
            player,
            rng.choice(TEXTS),
            rng.choice(channels),
            rng.choice([None, "phone", "tablet"]),
            rng.choice([None, "control", "control", "fast_match"]),
        )
        for player in [-4, 0, *range(3, 22), 31, 32, 999]
    ]


def _make_web_events():
    """Generate events near the day boundaries of the three-day window starting 2024-01-01."""
    rng = random.Random(3)
    start_us, day_us = 1704067200 * 10**6, DAY * 1000
    offsets = [
        -1,
        0,
        day_us - 1,
        day_us,
        2 * day_us,
        3 * day_us,
        3 * day_us + 999,
        3 * day_us + 1000,
    ]
    timestamps = [None, *(start_us + offset for offset in offsets)]
    choices = [
        timestamps,
        PLAYERS,
        [None, "signup", "Signup", "click", ""],
        [None, "", "{}"],
    ]
    return [tuple(map(rng.choice, choices)) for _ in range(200)]


_LOG_TYPES = [
    *[(code, f"对局{code}", "match") for code in (1, 2, 3, 4, 5, 6, 8, 9)],
    (7, None, None),
    (2010, '创建,"角色"', "account"),
    (2001, "系統", "Account"),
    (3001, "", "shop"),
    (4002, "观战", "social"),
]

_FUNNELS = {
    "one step": [(7, 0, None)],
    "two.cancels": [
        (1, 0, None),
        (2, 1, None),
        (4, 2, None),
        (9, 3, None),
        (6, 2, 1),
        (7, 3, 0),
    ],
    "never begun": [(4002, 0, None), (1, 1, None)],
    "大码": [(2**32 + 1, 0, None), (-1, 1, None)],
    "gap": [(1, 0, None), (9, 2, None)],
    "negative step": [(1, -1, None), (9, 1, None)],
    "only a cancel": [(6, 1, 0)],
    "cancel past the end": [(1, 0, None), (9, 1, None), (6, 2, 1)],
    "cancel to itself": [(1, 0, None), (9, 1, None), (6, 1, 1)],
}

_REQUESTS = [
    *[
        ("20171118", zone)
        for zone in ("UTC", "UTC", None, "Asia/Kathmandu", "America/New_York")
    ],
    *[
        ("20171118", zone)
        for zone in ("", "utc", " UTC", "+08:00", "PST", "Nowhere/Harbor")
    ],
    *[(day, "UTC") for day in ("20171116", "20171201", "19691231", "20160229")],
    *[
        (day, "UTC")
        for day in (None, "", "20170229", "20171332", "00000101", "２０１７１１１８")
    ],
    *[(day, "Nowhere/Harbor") for day in ("20171118 ", "20171118\n", "2017-11-18")],
    ("20171105", "America/New_York"),
    ("20171015", "America/Sao_Paulo"),
    ("19691230", "Africa/Monrovia"),
]


def write_edge_case_tables(output_dir, seed=1):
    log = make_edge_case_log(seed)
    tables = {
        "common_log": [[r[name] for name in LOG_ARROW_SCHEMA.names] for r in log],
        "log_dump_lines": _make_dump_lines(log),
        "player_profiles": _make_profiles(),
        "log_types": _LOG_TYPES,
        "funnel_rules": [
            (name, *rule) for name, rules in _FUNNELS.items() for rule in rules
        ],
        "run_requests": [
            (request_id, *request) for request_id, request in enumerate(_REQUESTS, -1)
        ],
        "events": _make_web_events(),
    }
    return _write_tables(output_dir, tables)


def write_empty_tables(output_dir):
    return _write_tables(output_dir, dict.fromkeys(SCHEMAS, ()))


def _write_tables(output_dir, tables):
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name].names, values)) for values in rows]
        pq.write_table(
            pa.Table.from_pylist(records, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
