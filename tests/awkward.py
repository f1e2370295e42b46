"""Generate a small test dataset dense in edge cases. All data, including the malformed text, is synthetic.

Values are drawn from short lists, so ties, duplicates and boundary values coincide far more often than in real data.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from airsift.schema import (
    COLUMN_BY_WIRE_KEY,
    MEASURES,
    NUMBER_COLUMNS,
    PAIRED_SENSORS,
    WIRE_KEYS,
)

# Two stations are co-located, a chain crosses the antimeridian, two are near the pole, and two have invalid positions.
STATION_COORDINATES = {
    "HUB": (10.0, 20.0),
    "hub": (10.0, 20.0),
    " hub\t": (10.02, 20.01),
    "Dépôt": (10.05, 20.03),
    "Dépôt": (10.09, 20.02),
    "": (9.99, 19.98),
    "\U0001f333" * 100: (10.01, 19.99),
    'Ａ, "quoted" \\': (10.003, 20.004),
    "East": (-16.5, 179.99),
    "West": (-16.51, -179.98),
    "Seam": (-16.52, 180.0),
    "Pole": (89.99, 10.0),
    "Over the pole": (89.985, -170.0),
    "NaN": (0.0, 0.0),
    "Lost": (255.0, 255.0),
}
STATION_NAMES = [*STATION_COORDINATES, *["HUB"] * 7]

# The second range includes the hour that New York skips when daylight saving time starts.
TIME_RANGES = [(datetime(2024, 2, 28, 20), 80), (datetime(2024, 3, 10), 5)]
OUTLIER_TIMESTAMPS = [
    datetime(2000, 1, 1, 0, 6),
    datetime(1969, 12, 31, 23, 30),
    datetime(2031, 7, 1),
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "1-3-2024 2:16",
    "31-02-2024 00:00",
    "01-03-2024 24:00",
    "01-03-2024 10:00 ",
    "01-03-0000 10:00",
]

TYPICAL_VALUES = [
    0.0,
    0.01,
    0.06,
    1.0,
    1.01,
    20.0,
    55.5,
    60.0,
    80.25,
    120.0,
    150.0,
    -3.5,
]
EXTREME_VALUES = [
    -0.0,
    999.994,
    999.995,
    -999.995,
    9999.995,
    20000.0,
    1e6,
    1e-7,
    1 / 3,
    math.inf,
    -math.inf,
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"[]",
    b'[{"NAME": "HUB"}]',
    b"gateway: ok",
    b'{"NAME": "\xff"}',
]
EDGE_CASE_JSON_FIELDS = [
    ("HUMIDITY", "12.5"),
    ("HUMIDITY", "NaN"),
    ("LIGHT", "-Infinity"),
    ("LIGHT", "INF"),
    ("PM2_MAX", True),
    ("PM2_MIN", [1, 2]),
    ("SOUND", {"NAME": "nested"}),
    ("NAME", math.nan),
    ("NAME", 17),
    ("NAME", '"NaN"'),
    ("Name", "wrong case"),
    ("", 1),
]
EDGE_CASE_CSV_VALUES = [
    "",
    "NA",
    "N/A",
    "NaN",
    "null",
    "ERR",
    "12,5",
    " 7",
    "7d",
    "inf",
    "+5",
    ".5",
    "5.",
    "007",
    "1e2",
    "1e999",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_generate_feed_tables(rng),
        "topic_messages": _generate_messages(rng),
        "wire_readings": [
            {"row_id": row_id, "batch_id": batch_id, **_generate_reading(rng)}
            for row_id, batch_id in _generate_row_and_batch_ids(rng)
        ],
        "raw_store": _generate_raw_rows(rng),
        "curated_store": _generate_curated_rows(rng),
    }


def _time(rng: random.Random) -> datetime:
    if rng.random() < 0.01:
        return rng.choice(OUTLIER_TIMESTAMPS)
    start, hours = rng.choices(TIME_RANGES, [9, 1])[0]
    return start + timedelta(minutes=30 * rng.randrange(2 * hours))


def _random_stored_timestamp(rng: random.Random) -> datetime:
    return _time(rng) + timedelta(
        microseconds=rng.choices([0, 1, 500_000], [18, 1, 1])[0]
    )


def _random_coordinates(rng: random.Random, station: str | None) -> tuple[float, float]:
    return (
        STATION_COORDINATES[station]
        if station in STATION_COORDINATES and rng.random() < 0.9 or station == "Lost"
        else rng.choice(list(STATION_COORDINATES.values()))
    )


def _generate_row_and_batch_ids(rng: random.Random) -> list[tuple[int, int]]:
    """Pair unique row IDs, both dense and sparse, with unordered batch IDs. One batch has a third of the rows."""
    row_ids = [
        *range(-5, 400),
        *rng.sample(range(1000, 2**22), 400),
        *rng.sample(range(2**35, 2**40), 95),
    ]
    batch_ids = [0, 1, 2, 5, 99_999, 100_000, 2**18, 2**33, 3, 3, 3, 3]
    return [
        (row_id, rng.choice(batch_ids) if rng.random() < 0.97 else 10 + row_id % 50)
        for row_id in sorted(row_ids)
    ]


def _generate_reading(rng: random.Random) -> dict:
    def random_value() -> float | None:
        return rng.choice(
            rng.choices([TYPICAL_VALUES, [None, math.nan], EXTREME_VALUES], [92, 6, 1])[
                0
            ]
        )

    station = (
        rng.choice(STATION_NAMES)
        if rng.random() < 0.96
        else rng.choice([None, "x" * 101])
    )
    row = {column: random_value() for column in NUMBER_COLUMNS} | {
        "station_name": station
    }
    if rng.random() < 0.95:
        row["lattitude"], row["longitude"] = _random_coordinates(rng, station)
    row["lastupdatedatetime"] = (
        f"{_time(rng):%d-%m-%Y %H:%M}"
        if rng.random() < 0.95
        else rng.choice(MALFORMED_TIMESTAMPS)
    )
    return row


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    for offset, batch_id in _generate_row_and_batch_ids(rng):
        row = _generate_reading(rng)
        fields = [
            (key, row[column])
            for key, column in COLUMN_BY_WIRE_KEY.items()
            if rng.random() < 0.99
        ]
        fields += rng.sample(EDGE_CASE_JSON_FIELDS, rng.choices([0, 2], [8, 2])[0])
        rng.shuffle(fields)
        serialized_fields = (
            json.dumps(dict([field]), ensure_ascii=rng.random() < 0.5)[1:-1]
            for field in fields
        )
        full_payload = f"{{{', '.join(serialized_fields)}}}".encode()
        duplicate_payload = (
            rng.choice(messages)["payload"] if messages else full_payload
        )
        payload = rng.choices(
            [
                full_payload,
                duplicate_payload,
                full_payload[:-9],
                rng.choice(MALFORMED_PAYLOADS),
            ],
            [75, 18, 2, 5],
        )[0]
        broker_time = datetime(2024, 3, 2 if batch_id < 3 else 3) + timedelta(
            microseconds=rng.randrange(10**10)
        )
        messages.append(
            {
                "msg_offset": offset,
                "batch_id": batch_id,
                "broker_time": broker_time,
                "payload": payload,
            }
        )
    return messages


def _generate_feed_tables(rng: random.Random) -> dict[str, list[dict]]:
    def format_csv_line(cells: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(cells)
        return buffer.getvalue()

    keys = list(WIRE_KEYS)
    headers = {
        1: keys,
        2: rng.sample(keys, len(keys)),
        3: ['say "hi", twice', "", *keys, "NAME", "HUMIDITY"],
        4: ["Light", " SOUND", *keys[:1], *keys[3:21], *keys[22:]],
        5: keys,
        6: keys,
    }
    lines = []
    for source_id, row_count in {1: 320, 2: 130, 3: 100, 4: 60, 5: 30, 99: 5}.items():
        header = headers.get(source_id, keys)
        for row_no in sorted(rng.sample(range(row_count + row_count // 4), row_count)):
            row = _generate_reading(rng)
            cells = [
                (
                    rng.choice(EDGE_CASE_CSV_VALUES)
                    if rng.random() < 0.03
                    else row.get(COLUMN_BY_WIRE_KEY.get(key))
                )
                for key in header
            ]
            cells = rng.choices(
                [cells, cells[:9], [*cells, "surplus"], header, []], [90, 3, 3, 2, 2]
            )[0]
            lines.append(
                {
                    "source_id": source_id,
                    "row_no": row_no,
                    "line_text": format_csv_line(cells),
                }
            )
    offsets = {1: 113, 2: 0, 4: 75, 5: 2 * 10**9, 6: 0, 77: 5}
    return {
        "feed_files": [
            {
                "source_id": source_id,
                "file_name": f"{source_id}.csv",
                "header_line": format_csv_line(header),
            }
            for source_id, header in headers.items()
        ],
        "feed_lines": lines,
        "feed_offsets": [
            {"source_id": source_id, "last_row": last_row}
            for source_id, last_row in offsets.items()
        ],
    }


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    rows = []
    weights = [5] * len(TYPICAL_VALUES) + [4, 1]
    for row_id in rng.sample(range(1, 2**24), 1500):
        station = rng.choice(STATION_NAMES)
        row = {
            column: rng.choices([*TYPICAL_VALUES, None, 999.99], weights)[0]
            for column in NUMBER_COLUMNS
        }
        for sensor in PAIRED_SENSORS[3:6]:
            if rng.random() < 0.85:
                row[f"{sensor}_max"], row[f"{sensor}_min"] = (
                    rng.choice([7, 8, 9]) if sensor == "pm2" else 7
                ), 5
        row["lattitude"], row["longitude"] = (
            _random_coordinates(rng, station) if rng.random() < 0.95 else (None, 20)
        )
        timestamp = _random_stored_timestamp(rng) if rng.random() < 0.97 else None
        rows.append(
            row
            | {"id": row_id, "station_name": station, "lastupdatedatetime": timestamp}
        )
    return rows


def _generate_curated_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1800):
        station = rng.choice(STATION_NAMES)
        row = {measure: rng.choice([*TYPICAL_VALUES, None]) for measure in MEASURES}
        row |= (
            {"air_pressure": 1013.1}
            if station == "East"
            else {"co": 999999.99} if station == "West" else {}
        )
        row["latitude"], row["longitude"] = _random_coordinates(rng, station)
        row["air_index"] = rng.choice([None, -20, 0, 60, 99, 100, 100, 101, 140, 180])
        rows.append(
            row
            | {
                "station_name": station,
                "last_updated_datetime": _random_stored_timestamp(rng),
            }
        )
    latest_time = datetime(2024, 3, 12)
    for hours_ago, air_index in [(0, 5), (0, None), (24, None), (24, 7), (25, 9)]:
        rows.append(
            rows[0]
            | {
                "station_name": "Daily",
                "last_updated_datetime": latest_time - timedelta(hours=hours_ago),
            }
        )
        rows[-1]["air_index"] = air_index
    rows.append(rows[0] | {"station_name": "Unscored", "air_index": None})
    return rows + rng.choices(rows, k=150) + [rows[1]] * 100
