"""Generate a small edge-case recording with ties, nulls, duplicates and boundary values.

All data is synthetic, including the emails, card numbers and malformed payloads.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from rillway.plans.recording import TABLES
from rillway.schemas import USER_FIELDS
from tests.support import jan_ts, write_parquet

IDS = [None, 0, -1, 1, 1, 1, 1, 1, 2, 3, 2**40, *range(4, 14)]
COUNTRIES = [None, "", "Perú", "Peru\u0301", "perú", "Perú "]
SALARIES = [None, 0.0, -5.5, 1e5, 2.5e4, 1 / 3]
TITLES = [None, "", "null", "1E+02", 'line\nbreak "quoted" \U0001f600']
ARRIVALS = [
    jan_ts(text)
    for text in (
        "27 00:00",
        "27 11:59:59.999999",
        "28 00:00",
        "30 00:00",
        "30 23:59:59",
    )
]
# Delay from event time to arrival time, in seconds: at, just below and just above each threshold.
DELAYS = [
    0,
    0,
    0,
    1,
    1800,
    1801,
    3600,
    86_399,
    86_400,
    86_401,
    3 * 86_400,
    -3600,
    60 * 365 * 86_400,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"[1]",
    b" { } ",
    b'{"id":1,"user_id":1',
    b'{"id":1,"user_id":1} x',
    b'{"id":1,"user_id":1}{"id":2}',
    b"{'id':1,'user_id':1}",
    '{"id":77,"user_id":77,"country":"Perú"}'.encode("iso-8859-1"),
]
WRONG_TYPE_VALUES = ["7", 1.5, 10**20, [1], {"id": 1}, True]


def write_recording(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every recording table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        write_parquet(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)


def write_edge_case_recording(output_dir: Path, seed: int = 1) -> str:
    random = Random(seed)
    burst_users = [
        {"id": 100 + n, "registration_dttm": "2024-01-29 10:00:00", "country": None}
        for n in range(6)
    ]
    registrations = [_make_payload(random, _make_registration) for _ in range(120)]
    registrations += [(ARRIVALS[3], json.dumps(user).encode()) for user in burst_users]
    texts = [None, b"", b"a", b"A", b" a", b"\xff", "é".encode()]
    tables = {
        "user_topic": _make_messages(random, "users", registrations, [None]),
        "sale_topic": _make_messages(
            random,
            "sales",
            [_make_payload(random, _make_sale) for _ in range(250)],
            texts,
        ),
        "text_topics": [
            message
            for topic in ("test_topic", "test_007", "Test_topic", "testXtopic", "007")
            for message in _make_messages(
                random,
                topic,
                [(random.choice(ARRIVALS), random.choice(texts)) for _ in range(25)],
                texts,
            )
        ],
        "user_files": _make_user_files(random),
        "user_updates": _make_user_updates(random),
        "user_changes": _make_user_changes(random),
        "stored_counts": _make_stored_counts(random),
        "progress_log": _make_progress_log(random),
    }
    for records in tables.values():
        random.shuffle(records)
    return write_recording(output_dir, tables)


def _make_messages(
    random: Random, topic: str, payloads: list[tuple], keys: list[bytes | None]
) -> list[dict]:
    """Offsets have gaps and do not follow the order of arrival."""
    offsets = random.sample([*range(400), *range(2**40, 2**40 + 30)], len(payloads))
    return [
        {
            "msg_offset": offset,
            "msg_partition": random.choice([0, 0, 7]),
            "topic": topic,
            "msg_ts": arrival_ts,
            "msg_ts_type": 1,
            "msg_key": random.choice(keys),
            "msg_value": value,
        }
        for offset, (arrival_ts, value) in zip(offsets, payloads)
    ]


def _make_payload(random: Random, make_fields) -> tuple[datetime, bytes | None]:
    arrival_ts = random.choice(ARRIVALS)
    if random.random() < 0.15:
        return arrival_ts, random.choice(MALFORMED_PAYLOADS)
    event_ts = arrival_ts - timedelta(seconds=random.choice(DELAYS))
    ts_strings = [
        f"{event_ts.isoformat()}Z",
        str(event_ts),
        f"{(event_ts + timedelta(minutes=330)).isoformat()}+05:30",
    ]
    raw_ts = random.choice(
        ts_strings if random.random() < 0.9 else [None, "", "2024-02-30 00:00:00"]
    )
    fields = {
        name: value
        for name, value in make_fields(random, raw_ts).items()
        if random.random() < 0.95
    }
    return arrival_ts, json.dumps(fields, ensure_ascii=random.random() < 0.5).encode()


def _make_registration(random: Random, time: str | None) -> dict:
    return {
        "registration_dttm": time,
        "id": random.choice(
            [*IDS, *range(20, 36)] if random.random() < 0.9 else WRONG_TYPE_VALUES
        ),
        "country": random.choice(COUNTRIES),
        "Country": "ignored",
        "salary": random.choice([*SALARIES, 7, "NaN", "12"]),
        "title": random.choice(TITLES),
    }


def _make_sale(random: Random, time: str | None) -> dict:
    return {
        "sale_dt": time,
        "price": random.choice(
            [None, 0, -3, 5, 8, 40, 2**31 - 1, 2**31 - 1, 2**31, "5"]
        ),
        "user_id": random.choice(
            [*IDS, *IDS, *range(20, 40)]
            if random.random() < 0.95
            else WRONG_TYPE_VALUES
        ),
    }


def _make_user(random: Random) -> dict:
    return dict.fromkeys(USER_FIELDS) | {
        "registration_dttm": random.choice(
            [None, datetime(1969, 12, 31, 23, 59, 59, 999_999), *ARRIVALS]
        ),
        "id": random.choice(IDS),
        "email": random.choice(
            [None, "", " "] * 8 + ["a@x.example", " A@X.example", "É@x.example", "42"]
        ),
        "cc": random.choice([None, ""] * 12 + ["42", "42 ", "43"]),
        "country": random.choice(COUNTRIES),
        "salary": random.choice([*SALARIES, -0.0, float("nan"), float("inf")]),
        "title": random.choice(TITLES),
    }


def _make_user_files(random: Random) -> list[dict]:
    """Build user file rows. No file exists on the first day, two share an mtime, and one has mixed mtimes."""
    mtimes_by_file = {
        5: [jan_ts("28 00:00")],
        2: [jan_ts("28 00:00")],
        3: [jan_ts("28 00:00"), jan_ts("31 06:00")],
    }
    return [
        {"file_id": file_id, "file_row": row_index, "file_mtime": random.choice(mtimes)}
        | user
        for file_id, mtimes in mtimes_by_file.items()
        for row_index, user in enumerate(
            [dict.fromkeys(USER_FIELDS), *[_make_user(random) for _ in range(12)]]
        )
    ]


def _make_user_updates(random: Random) -> list[dict]:
    users = [
        _make_user(random) | {"id": random.choice([*IDS, 50, 51])} for _ in range(15)
    ]
    updates = [
        {"update_id": update_id, "batch_no": random.choice([0, 3, 4])}
        | random.choice(users)
        for update_id in range(40)
    ]
    return updates + updates[:5]


def _make_user_changes(random: Random) -> list[dict]:
    """Build an inconsistent change feed where a key can have any combination of change types in one commit."""
    versions = [0, 1, 48, 49, 168, 169, 288, 300]
    timestamps = [jan_ts("26 00:00"), jan_ts("26 12:00"), *ARRIVALS[:1], *ARRIVALS]
    return [
        {
            "commit_version": version,
            "commit_ts": commit_ts,
            "change_type": change_type,
            "id": user_id,
            "email": None,
            "country": random.choice([None, "", "", ""]),
            "salary": random.choice([None, float("nan"), float("nan")]),
            "title": "t",
        }
        for version, commit_ts in zip(versions, timestamps)
        for user_id in dict.fromkeys(IDS)
        for change_type in (
            "delete",
            "insert",
            "update_postimage",
            "update_preimage",
            "unheard_of",
        )
        if random.random() < 0.3
    ]


def _make_stored_counts(random: Random) -> list[dict]:
    return [
        {
            "window_start": random.choice(
                [None, jan_ts("20 00:00"), jan_ts("27 00:00"), jan_ts("30 00:00")]
            ),
            "country": random.choice(COUNTRIES),
            "count_by_country": random.choice([None, 1, 1, 1000]),
        }
        for _ in range(20)
    ]


def _make_progress_log(random: Random) -> list[dict]:
    offsets = [
        None,
        "{",
        "[1]",
        "{}",
        '{"logOffset":3}',
        '{"t":{"0":5}} x',
        '{"t":{"0":null,"1":2}}',
    ]
    offsets += [
        json.dumps({"t": {"1": n, "0": 9 - n}, "u": {"0": n}}) for n in range(10)
    ]

    def make_nullable_list(factory) -> list | None:
        return random.choice(
            [
                None,
                [],
                [factory()],
                [factory()],
                [None, factory()],
                [factory(), factory()],
            ]
        )

    def make_state_operator() -> dict:
        return {
            "operator_name": random.choice([None, "dedupe"]),
            "num_rows_total": random.choice([None, 1, 5, 5, 9]),
            "num_rows_dropped_by_watermark": random.choice([None, 0, 2]),
        }

    def make_source() -> dict:
        return {
            "end_offset": random.choice(offsets),
            "latest_offset": random.choice(offsets),
        }

    def make_event(query_id: str, run_id: str, batch_id: int, time: datetime) -> dict:
        duration_ms = random.choice([None, 5, 10_000, 10_001, 10_001, 30_000])
        return {
            "query_id": query_id,
            "run_id": run_id,
            "query_name": random.choice([None, "a", "b"]),
            "batch_id": batch_id,
            "trigger_ts": time,
            "num_input_rows": (
                random.choice([0, 10, 20, 70]) if query_id == "busy" else 10
            ),
            "duration_ms": random.choice(
                [None, *[{"trigger_execution": duration_ms}] * 5]
            ),
            "state_operators": make_nullable_list(make_state_operator),
            "sources": make_nullable_list(make_source),
        }

    events = [
        make_event(query_id, run_id, batch_id, time)
        for query_id, run_id, sample_rate in (
            ("busy", "r1", 0.9),
            ("busy", "r2", 0.3),
            ("busy", "r0", 0.1),
        )
        for batch_id in range(9)
        for time in ARRIVALS
        if random.random() < sample_rate
    ]
    events += [
        make_event("quiet", "r3", 0, ARRIVALS[1]),
        make_event("quiet", "r4", 4, ARRIVALS[2]),
    ]
    return events + events[:8]
