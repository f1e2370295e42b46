"""Tests for replaying quarantined messages. The misspelt and malformed payloads are synthetic."""

import json
from dataclasses import replace

import pytest

from airsift.plans.quarantine import (
    create_folder_quarantine,
    replay,
    replay_quarantine,
    with_fixed_keys,
)
from airsift.schema import TOPIC_ENVELOPE
from airsift.sources.tables import read_table
from airsift.streaming.consumer import consume_table, create_folder_targets
from tests.support import (
    FailingTable,
    make_dataframe,
    make_message,
    collect_rows,
    write_tables,
)

KEY_FIXES = [
    {"fix_id": fix_id, "sent_key": sent_key, "wire_key": wire_key}
    for fix_id, (sent_key, wire_key) in enumerate(
        [("nom", "NAME"), ("name", "NAME"), ("LIGHT", "NAME"), ("nom", "Name")]
    )
]
POSITION_FIXES = [
    {
        "fix_id": fix_id,
        "station_name": name,
        "latitude": latitude,
        "longitude": longitude,
    }
    for fix_id, (name, latitude, longitude) in enumerate(
        [("B", 1, 1), ("B", 2, 3), ("B", 0, 0), ("C", None, 1)]
    )
]


def misspell_name_key(message: dict) -> dict:
    return message | {"payload": message["payload"].replace(b'"NAME"', b'"name"')}


MESSAGES = [
    make_message(1, humidity=10),
    make_message(2, minute=1, humidity=10.01),
    make_message(3, name="B", lattitude=None, humidity=0),
    misspell_name_key(make_message(4, name="B", minute=2)),
    misspell_name_key(make_message(5, name="A", minute=1)),
    misspell_name_key(make_message(6, name="C", minute=3, longitude=None)),
    misspell_name_key(make_message(7, name="B", lattitude=0.0, longitude=0.0)),
    make_message(8) | {"payload": b'{"name": "B"'},
    misspell_name_key(make_message(9, batch_id=1, name="D")),
    make_message(10, name="B"),
]


def test_replay_assigns_first_matching_outcome_to_each_message(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        topic_messages=MESSAGES,
        key_fixes=KEY_FIXES,
        position_fixes=POSITION_FIXES,
    )
    columns = [
        "msg_offset",
        "first_reason",
        "outcome",
        "raw_added",
        "double(latitude)",
        "double(humidity)",
    ]
    assert sorted(
        replay_quarantine(spark, data_dir).selectExpr(*columns).collect()
    ) == [
        (3, "no_position", "recovered", False, 2, 0),
        (4, "no_name", "recovered", True, 10, 10.01),
        (5, "no_name", "duplicate", False, None, None),
        (6, "no_name", "no_position", False, None, None),
        (7, "no_name", "duplicate", False, None, None),
        (8, "unreadable", "unreadable", False, None, None),
        (9, "no_name", "recovered", True, 10, 0),
    ]


def test_failed_or_repeated_replay_creates_no_duplicates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        topic_messages=MESSAGES,
        key_fixes=KEY_FIXES,
        position_fixes=POSITION_FIXES,
    )
    fixes = [
        read_table(spark, data_dir, name) for name in ("key_fixes", "position_fixes")
    ]
    targets = consume_table(
        spark, data_dir, create_folder_targets(spark, tmp_path / "data", fills=True)
    )
    quarantine = create_folder_quarantine(
        spark, tmp_path / "data", targets, TOPIC_ENVELOPE
    )
    with pytest.raises(ConnectionError):
        replay(
            replace(quarantine, verdicts=FailingTable(quarantine.verdicts)),
            *fixes,
            targets
        )
    for _ in range(2):
        replay(quarantine, *fixes, targets)
    assert dict(targets.raw.read().select("id", "msg_offset").collect()) == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 9,
    }
    assert sorted(row.msg_offset for row in targets.curated.read().collect()) == [
        1,
        2,
        3,
        4,
        9,
    ]
    still_quarantined = {
        row["msg_offset"]: (row["reason"], row["payload"])
        for row in collect_rows(quarantine.read())
    }
    assert still_quarantined == {
        6: ("no_position", MESSAGES[5]["payload"]),
        8: ("unreadable", MESSAGES[7]["payload"]),
    }


def test_key_fixes_copy_top_level_values_of_every_type(spark):
    expected_names = {
        ' {"nom": "old", "n\\u0061me": "[\\"é\\\\]"}': '["é\\]',
        '{"name": "first", "name": "~last"}': "~last",
        '{"nom": "other", "name": null}': None,
        '{"name": "ignored", "NAME": null}': None,
        '{"name": "12.5"}': "12.5",
        '{"name": 12.5}': 12.5,
        '{"name": -Infinity}': float("-inf"),
        '{"name": {"a": ["~b", true]}}': {"a": ["~b", True]},
        '{"LIGHT": 1, "inner": {"name": "nested"}}': "absent",
    }
    messages_df = make_dataframe(
        spark,
        "topic_messages",
        [
            make_message(n) | {"payload": text.encode()}
            for n, text in enumerate(expected_names)
        ],
    )
    fixed_df = with_fixed_keys(
        messages_df, make_dataframe(spark, "key_fixes", KEY_FIXES), ["msg_offset"]
    ).orderBy("msg_offset")
    assert [
        json.loads(row.payload).get("NAME", "absent") for row in fixed_df.collect()
    ] == list(expected_names.values())
