"""Generate small datasets covering the edge cases that the input formats allow.

All data is synthetic, including the API keys and corrupted payloads. Timestamps fall on and next
to every boundary, the data is skewed so that one city has a third of the rows, and locations
include the poles and both sides of the antimeridian.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
MARCH_8 = 1_741_392_000_000
MARCH_15 = 1_741_996_800_000

_TEXT = pa.string()
_BYTES = pa.binary()
_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_TIMESTAMP = pa.timestamp("us", "UTC")
_READING_COLUMNS = {
    "city_name": _TEXT,
    "temperature_celsius": _REAL,
    "humidity_percent": _INT,
    "wind_speed_mps": _REAL,
    "weather_description": _TEXT,
    "event_timestamp_ms": _LONG,
    "processing_timestamp": _TIMESTAMP,
}
_MESSAGE_COLUMNS = {"topic": _TEXT, "msg_key": _BYTES, "msg_value": _BYTES}
_DATASET_SCHEMAS = {
    "weather_readings": _READING_COLUMNS,
    "legacy_readings": {
        name: pa.int16() if name == "humidity_percent" else data_type
        for name, data_type in _READING_COLUMNS.items()
        if name != "wind_speed_mps"
    },
    "topic_messages": {
        "msg_offset": _LONG,
        "msg_partition": _LONG,
        **_MESSAGE_COLUMNS,
        "msg_timestamp": _TIMESTAMP,
        "timestamp_type": _INT,
    },
    "producer_sends": {
        "send_id": _LONG,
        "collector_id": _LONG,
        **_MESSAGE_COLUMNS,
        "sent_at": _TIMESTAMP,
    },
    "poll_targets": {
        "target_id": _LONG,
        "collector_id": _LONG,
        "city": _TEXT,
        "api_key": _TEXT,
    },
    "api_responses": {
        "response_id": _LONG,
        "target_id": _LONG,
        "city": _TEXT,
        "requested_at": _TIMESTAMP,
        "elapsed_ms": _INT,
        "http_status": _INT,
        "error_text": _TEXT,
        "body": _TEXT,
    },
    "offset_commits": {
        "commit_id": _LONG,
        "consumer": _TEXT,
        "msg_partition": _LONG,
        "last_offset": _LONG,
        "committed_at": _TIMESTAMP,
    },
    "city_directory": {
        "city_name": _TEXT,
        "country": _TEXT,
        "latitude": _REAL,
        "longitude": _REAL,
        "utc_offset_seconds": _INT,
    },
}

_LOCATIONS = [
    ("London", "XA", 51.5, -0.1, 0),
    ("london", "XA", 51.5, -0.1, 3_600),
    ("London ", None, 52.0, 1.0, None),
    ("Åb/c d'É (x)", "XB", 10.0, 179.7, 45_900),
    ("ギハ=%2F", "XB", 10.2, -180.0, -39_600),
    ("007", "XC", 90.0, 0.0, -12_600),
    ("..", "XC", 89.2, 135.0, 19_800),
    ("", "XA", 51.0, 0.0, 0),
    ("Nowhere", "XD", 91.0, 0.0, 0),
    ("Unplaced", "XD", None, float("nan"), 0),
    *((f"Chain {n}", "XA", 51.5 - 1.2 * n, -0.1, 0) for n in range(1, 5)),
]
_CITIES = [
    *["London"] * 6,
    *(location[0] for location in _LOCATIONS[:10]),
    "町" * 90,
    "  ",
    None,
]
_WEATHER_DESCRIPTIONS = [
    "steady rain",
    "Steady RAIN",
    " fine rain ",
    "snow",
    "clear",
    "clear",
    "",
    " ",
    None,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -DAY - 1,
    MARCH_8 // 1_000,
    2**63 - 1,
    -(2**63),
    253_402_300_800_000,
]

_EDGE_CASE_VALUES = [
    None,
    "",
    "12",
    "1.5",
    " 3",
    "1e2",
    "1,5",
    "007",
    "NaN",
    True,
    80.0,
    2**31,
    2**70,
]
_EDGE_CASE_VALUES += [-1, 0, 360, [], {}, [5], {"name": "inner", "dt": 1}]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"\xff\xfe",
    b'{"name": "\xe9"}',
    b"probe",
    b"null",
    b"7",
]
_MALFORMED_PAYLOADS += [
    b"[]",
    b'[{"name": "London"}]',
    b"{}",
    b' {\n"name": "London"} ',
    b'{"name": "L',
]
_MALFORMED_PAYLOADS += [
    b'{"name": "London", "main": {"temp": 1,, }, "dt": 5}',
    b'{"name": "a\tb"}',
]
_EXTRA_FIELDS = [
    {"uv": 3},
    {"uv": {"index": 2.5}},
    {"uv": "4", "Name": "Cased"},
    {"rain": {"1h": 1}, "snow": {"1h": True}},
    {"rain": {"1h": 0.25}, "snow": {"1h": 2}},
    {"alerts": [], "always_null": None, "always_empty": [], "bare": {}},
    {
        "alerts": [
            {"text": 'a "gale"\né', "zones": [[1], [2.0]]},
            {"Text": "b", "zones": []},
        ]
    },
    {"alerts": [{"text": 5}], "odd name`: <x>": {"a.b": 1, "a": {"b": 2}, "A": None}},
    {
        "place": {"name": "Second"},
        "now": {"temp_c": 5, "wind_kph": 36, "sky": {"text": "rain"}},
    },
    {"place": {"name": ""}, "now": {"temp_c": "5", "humidity": 50.5, "sky": 3}},
    {"place": "not an object", "city": "Elsewhere", "payload": 1},
]


def timestamp_from_ms(ms: int, extra_us: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(0, 0, extra_us, ms)


def write_edge_case_data(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    rows_by_dataset = {
        "weather_readings": _generate_readings(rng, 2_500),
        "legacy_readings": [row[:3] + row[4:] for row in _generate_readings(rng, 100)],
        "topic_messages": messages,
        "producer_sends": _generate_sends(rng, messages),
        "poll_targets": _generate_targets(rng),
        "api_responses": _generate_api_calls(rng),
        "offset_commits": _generate_commits(rng, messages),
        "city_directory": _LOCATIONS,
    }
    return _write_datasets(data_dir, rows_by_dataset)


def write_empty_data(data_dir: Path) -> str:
    return _write_datasets(data_dir, dict.fromkeys(_DATASET_SCHEMAS, []))


def _write_datasets(data_dir: Path, rows_by_dataset: dict[str, list[tuple]]) -> str:
    for name, columns in _DATASET_SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_dataset[name]
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_readings(rng: random.Random, count: int) -> list[tuple]:
    null_or_non_finite = [None, float("nan"), float("inf")]
    rows = []
    for _ in range(count):
        event_ms = (
            MARCH_8
            - DAY
            + rng.randrange(5 * 48) * 30 * MINUTE
            + rng.choice([0, 0, 0, -1, 1])
        )
        delay_ms = rng.choice([0, 5 * MINUTE, 5 * MINUTE + 1, 2 * DAY, -MINUTE])
        typical_temps = [-1.5, 0.0, 2.0, 2.5, 18.0, 25.25]
        temperature = _maybe_edge_case(
            rng, typical_temps[event_ms // (7 * HOUR) % 6], typical_temps, 0.25
        )
        row = (
            rng.choice(_CITIES),
            _maybe_edge_case(
                rng,
                temperature,
                [*null_or_non_finite, -90.0, 60.0, 60.01, -999.0, 10.5, 10.0],
            ),
            _maybe_edge_case(rng, rng.randrange(101), [None, -1, 255]),
            _maybe_edge_case(
                rng, rng.randrange(200) / 8, [*null_or_non_finite, -1.0, 120.0, 999.9]
            ),
            rng.choice(_WEATHER_DESCRIPTIONS),
            _maybe_edge_case(rng, event_ms, _EDGE_CASE_TIMESTAMPS),
            timestamp_from_ms(event_ms + delay_ms, rng.choice([0, 0, 500])),
        )
        rows += [row] * _maybe_edge_case(rng, 1, [2, 5])
    return [*rows, *[(*[None] * 6, timestamp_from_ms(MARCH_8))] * 3]


def _generate_payload(rng: random.Random, ms: int) -> dict:
    conditions = [
        {
            "id": 1,
            "main": rng.choice(["Rain", "rain", "Fog", None]),
            "description": description,
        }
        for description in rng.sample(_WEATHER_DESCRIPTIONS, rng.randrange(4))
    ]
    payload = {
        "coord": {"lon": 1, "lat": rng.choice([51.5, 51.5, 51.5, None])},
        "weather": _maybe_edge_case(
            rng, conditions, [[None, *conditions], [*conditions, '{"id": 2}']], 0.1
        ),
        "main": {
            "temp": rng.randrange(-400, 260) / 4,
            "pressure": rng.randrange(990, 999),
        },
        "wind": {
            "speed": rng.choice([0, 3.5, 120, 120.5]),
            "deg": rng.choice([22, 23, 337, 338]),
        },
        "dt": ms // 1_000 // 900 * 900 + rng.choice([0, 0, 1]),
        "sys": {"id": rng.randrange(2), "country": rng.choice(["XA", "XA", "XB"])},
        "id": rng.randrange(3),
        "name": rng.choice(_CITIES),
        "ingestion_timestamp_ms": _maybe_edge_case(
            rng, ms, [*_EDGE_CASE_TIMESTAMPS, ms - DAY, ms + DAY + 1]
        ),
        **_maybe_edge_case(
            rng, {}, _EXTRA_FIELDS if ms >= MARCH_15 else _EXTRA_FIELDS[::3], 0.3
        ),
    }
    payload["main"]["humidity"] = rng.choice([0, 55, 100, 101])
    payload["wind"]["gust"] = rng.choice([None, 9, 9.5, "9"])
    if rng.random() < 0.35:
        parent = rng.choice(
            [payload, payload, payload["main"], payload["wind"], *conditions]
        )
        field = rng.choice(list(parent))
        value = rng.choice(_EDGE_CASE_VALUES)
        # Parsers format integers wider than 64 bits differently, so keep them out of string fields.
        if value != 2**70 or isinstance(parent[field], int):
            parent[field] = value
    return payload


def _generate_messages(rng: random.Random) -> list[tuple]:
    offsets, rows = {0: 0, 1: 99_990, 5: 2**40}, []
    for _ in range(900):
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += _maybe_edge_case(rng, 1, [2, 250_000])
        event_ms = (
            MARCH_15
            - 3 * HOUR
            + rng.randrange(20) * 15 * MINUTE
            + rng.choice([0, 0, -1])
        )
        payload = _generate_payload(rng, event_ms)
        city = _maybe_edge_case(rng, str(payload["name"]), ["london,XA"], 0.005)
        key = _maybe_edge_case(rng, city.encode(), [None, b"", b"\xff"])
        value = _maybe_edge_case(
            rng, json.dumps(payload).encode(), _MALFORMED_PAYLOADS, 0.1
        )
        if rows and rng.random() < 0.15:
            key, value = rng.choice(rows)[3:5]
        published_at = timestamp_from_ms(event_ms, rng.choice([0, 0, 999]))
        rows.append(
            (offsets[partition], partition, "observations", key, value, published_at, 0)
        )
    rng.shuffle(rows)
    return rows


def _generate_sends(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    latencies = [
        timedelta(0),
        timedelta(0, 300),
        timedelta(0, 300, 1),
        timedelta(0, 0, -1),
    ]
    sampled_messages = rng.choices(messages, k=300)
    return [
        (
            send_id,
            send_id % 3,
            _maybe_edge_case(rng, topic, ["other"]),
            _maybe_edge_case(rng, key, [None, b""]),
            _maybe_edge_case(rng, value or b"", [b"lost"]),
            published_at - rng.choice(latencies),
        )
        for send_id, (_, _, topic, key, value, published_at, _) in enumerate(
            sampled_messages
        )
    ]


def _generate_targets(rng: random.Random) -> list[tuple]:
    api_keys = [None, "", *["made-up-key"] * 6]
    return [
        (target_id, target_id % 3, rng.choice(_CITIES), api_keys[-target_id % 8])
        for target_id in range(1, 17)
    ]


def _generate_api_calls(rng: random.Random) -> list[tuple]:
    malformed_bodies = [
        None,
        *(value.decode("latin-1") for value in _MALFORMED_PAYLOADS[1:]),
    ]
    rows = []
    for response_id in range(400):
        request_ms = MARCH_15 + rng.randrange(12) * 5 * MINUTE
        payload = _generate_payload(rng, request_ms)
        if rng.random() < 0.8:
            del payload["ingestion_timestamp_ms"]
        row = (
            response_id,
            rng.choice([3, 3, 3, 99, *range(2, 17)]),
            rng.choice(_CITIES),
            timestamp_from_ms(request_ms, rng.choice([0, 999])),
            rng.choice([0, 120, 121, 9_999, 10_000]),
            _maybe_edge_case(rng, 200, [None, None, 399, 400, 503], 0.4),
            "failed: http://service.invalid/?key=made-up-key",
            _maybe_edge_case(rng, json.dumps(payload), malformed_bodies, 0.3),
        )
        rows += [row] * _maybe_edge_case(rng, 1, [2, 3])
    return rows


def _generate_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    rows = [(1_000, "absent", 42, 0, timestamp_from_ms(MARCH_15))]
    for commit_id, (offset, partition, *_) in enumerate(rng.sample(messages, 30)):
        consumer = (
            rng.choice(["curated_stream", "Curated_Stream"])
            if partition
            else "raw_sink"
        )
        committed_at = timestamp_from_ms(MARCH_15 + rng.randrange(3))
        rows.append(
            (commit_id, consumer, partition, offset + rng.choice([0, 1]), committed_at)
        )
    return rows
