"""Tests for wire format encoding and decoding. The malformed payloads and lines are synthetic."""

import json
import math
import random
from datetime import datetime

from airsift.operators.cleaning import with_reading_time
from airsift.operators.codec import (
    decode_readings,
    encode_json,
    header_fields,
    is_valid_json_object,
    json_members,
)
from airsift.plans.stages import flat_records, parsed_records
from airsift.schema import COLUMN_BY_WIRE_KEY, NUMBER_KEYS, TEXT_KEYS
from airsift.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows

NULL_READING = dict.fromkeys(COLUMN_BY_WIRE_KEY.values())


def decode_in_python(payload: bytes | None) -> dict:
    try:
        parsed = json.loads((payload or b"").decode())
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return NULL_READING | {"parse_status": "unreadable"}
    row = NULL_READING | {"parse_status": "ok"}
    for key in TEXT_KEYS:
        value = parsed.get(key)
        if value is not None and value == value:
            row[COLUMN_BY_WIRE_KEY[key]] = (
                value if isinstance(value, str) else json.dumps(value)
            )
    for key in NUMBER_KEYS:
        value = parsed.get(key)
        if type(value) in (int, float) or value in ("NaN", "Infinity", "-Infinity"):
            row[COLUMN_BY_WIRE_KEY[key]] = (
                None if math.isnan(float(value)) else float(value)
            )
        elif value is not None:
            row["parse_status"] = "mistyped"
    return row


def make_messages_df(spark, payloads):
    return spark.createDataFrame(
        list(enumerate(payloads)), "number INT, payload BINARY"
    )


def test_decodes_edge_case_payloads(spark):
    cases = {
        b'{"HUMIDITY": NaN, "LIGHT": "NaN"}': {},
        b'{"HUMIDITY": Infinity, "LIGHT": "-Infinity"}': {
            "humidity": math.inf,
            "light": -math.inf,
        },
        b'{"HUMIDITY": 1e999}': {"humidity": math.inf},
        b'{"HUMIDITY": "1.5", "LIGHT": 2}': {"light": 2.0, "parse_status": "mistyped"},
        b'{"HUMIDITY": "+INF"}': {"parse_status": "mistyped"},
        b'{"HUMIDITY": "", "NAME": "~A"}': {
            "station_name": "~A",
            "parse_status": "mistyped",
        },
        b'{"HUMIDITY": 5, "HUMIDITY": "ERR"}': {"parse_status": "mistyped"},
        b'{"HUMIDITY": "ERR", "HUMIDITY": 5}': {"humidity": 5.0},
        b'{"humidity": 5, "DIAG": {"NAME": "inner"}, "_corrupt": "x", "~NAME": "y"}': {},
        b'{"\\u004eAME": "caf\\u00e9"}': {"station_name": "café"},
        b'{"NAME": NaN}': {},
        b'{"NAME": "NaN"}': {"station_name": "NaN"},
        b'{"NAME": "\\"NaN\\""}': {"station_name": '"NaN"'},
        b'{"NAME": -Infinity}': {"station_name": "-Infinity"},
        b'{"NAME": true, "LASTUPDATEDATETIME": [1]}': {
            "station_name": "true",
            "lastupdatedatetime": "[1]",
        },
        b'{"NAME": "A", "HUMIDITY": 5': {"parse_status": "unreadable"},
        b'{"NAME": "A\\u12", "HUMIDITY": 5}': {"parse_status": "unreadable"},
        b'{"NAME": "\xff", "HUMIDITY": 5}': {"parse_status": "unreadable"},
        b'{"NAME": 007}': {"parse_status": "unreadable"},
        b'[{"NAME": "A"}]': {"parse_status": "unreadable"},
    }
    expected = [
        NULL_READING | {"number": n, "parse_status": "ok"} | fields
        for n, fields in enumerate(cases.values())
    ]
    assert_same_rows(decode_readings(make_messages_df(spark, cases)), expected)


def test_numeric_literal_in_text_field_is_preserved_verbatim(spark):
    numbers = [
        "1.50",
        "1e2",
        "-0",
        "-2.5E-3",
        "1e999",
        "12",
        "0.1234567890123456789012",
        "1" * 30,
    ]
    template = r'{"REMARK": "7 \"8\" \\", "NAME": 3.0, "NAME": #, "LASTUPDATEDATETIME": "#", "DIAG": {"NAME": 4.0}}'
    messages_df = make_messages_df(
        spark, [template.replace("#", number).encode() for number in numbers]
    )
    decoded_df = decode_readings(
        messages_df.selectExpr("*", f"{json_members('payload')}[2].json AS member")
    )
    text_cols = ["station_name", "lastupdatedatetime", "member"]
    assert_same_rows(
        decoded_df.select(*text_cols),
        [dict.fromkeys(text_cols, number) for number in numbers],
    )


def test_decoding_matches_python_reference(spark, sample_dir, awkward_dir):
    datasets = (
        collect_rows(read_table(spark, data_dir, "topic_messages"))
        for data_dir in (sample_dir, awkward_dir)
    )
    payloads = [row["payload"] for rows in datasets for row in rows]
    rng = random.Random(1)
    payloads += [
        payload[: rng.randrange(len(payload))] for payload in payloads[-500:] if payload
    ]
    messages_df = make_messages_df(spark, payloads).selectExpr(
        "*", f"{is_valid_json_object('payload')} AS readable"
    )
    decoded = map(decode_in_python, payloads)
    expected = [
        row | {"number": n, "readable": row["parse_status"] != "unreadable"}
        for n, row in enumerate(decoded)
    ]
    assert_same_rows(decode_readings(messages_df), expected)


def test_long_payloads_are_fully_parsed(spark):
    payload = json.dumps(
        {"REMARK": 'a "b" \\' * 20_000, "LIGHT": "ERR", "HUMIDITY": 5}
    ).encode()
    [row] = collect_rows(decode_readings(make_messages_df(spark, [payload])))
    assert (row["parse_status"], row["humidity"]) == ("mistyped", 5.0)


def test_flattening_preserves_all_record_fields(spark, awkward_dir):
    nested_df = parsed_records(spark, awkward_dir)
    assert_same_rows(
        flat_records(spark, awkward_dir), nested_df.select("msg_offset", "record.*")
    )


def test_encodes_csv_lines_as_json_keyed_by_header(spark):
    header = 'LIGHT,NAME,"a ""b""",NAME'
    remark = 'x, "y" ' * 5000
    cases = {
        "1.5,[A],7,ignored": [1.5, "[A]", "7"],
        '+.5e1," B, ""C"" \\",NA': [5.0, ' B, "C" \\', None],
        '"12,5",N/A,x,y,surplus': [None, None, "x"],
        "007": [7.0, None, None],
        "": [None, None, None],
        '1,A,"' + remark.replace('"', '""') + '"': [1, "A", remark],
    }
    lines_df = spark.createDataFrame(
        [(header, line) for line in cases], "header_line STRING, line_text STRING"
    )
    encoded_df = encode_json(
        lines_df.selectExpr("line_text", f"{header_fields('header_line')} AS header")
    )
    expected = [
        dict(zip(["LIGHT", "NAME", 'a "b"'], values)) for values in cases.values()
    ]
    assert [json.loads(row["payload"]) for row in collect_rows(encoded_df)] == expected


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid = {
        "13-05-2019 12:16": datetime(2019, 5, 13, 12, 16),
        "10-03-2024 02:30": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "1-5-2019 2:16",
        "13-05-2019 12:16:30",
        "29-02-2019 00:00",
        "2019-05-13 12:16",
        "13-05-2019 12:16\n",
    ]
    invalid += ["13-05-2019 24:00", "13-05-2019 12:60", "１3-05-2019 12:16", None]
    df = spark.createDataFrame(
        [(text,) for text in [*valid, *invalid]], "lastupdatedatetime STRING"
    )
    assert dict(with_reading_time(df).collect()) == valid | dict.fromkeys(invalid)
