"""Test parsing of raw feed lines and relay payloads. All malformed inputs are synthetic."""

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col

from tagtide.plans.relay_log import (
    first_idle_stop,
    relay_payload_audit,
    relay_payload_entries,
)
from tagtide.sources.feed import decode_lines, lines_from_records, messages_from_lines
from tagtide.sources.relay import entries, read_lists
from tagtide.sources.tables import read_table
from tagtide.streaming.relay import relay_forwarding
from tests.tables import assert_matches_definition, at, create_df, collect_records


def decode(spark, data_folder, lines):
    records = [
        {"line_id": line_id, "received_at": at(0), "line": line}
        for line_id, line in enumerate(lines)
    ]
    decoded_df = decode_lines(
        read_table(spark, data_folder(feed_lines=records), "feed_lines")
    )
    return {record["line"]: record for record in collect_records(decoded_df)}


def test_classifies_lines_by_first_matching_kind(spark, data_folder):
    expected = {
        None: ("blank", None),
        " \x0b\r\n": ("blank", None),
        '{"id":9223372036854775807,"text":""}': ("message", 2**63 - 1),
        '{"\\u0069d":1,"text":"x","delete":{"id":2}}': ("message", 1),
        '{"id":1,"text":"x","extra":{"big":1e999,"deep":[[[null]]]}}': ("message", 1),
        '{"id":1,"text":null,"delete":{"id":2},"limit":{"missed":3}}': ("delete", 2),
        '{"limit":{"missed":3}}': ("limit", None),
        '{"id":9223372036854775808,"text":"x"}': ("invalid", None),
        '{"id":1.0,"text":"x"}': ("invalid", None),
        '{"id":"1","text":"x"}': ("invalid", None),
        '{"ID":1,"text":"x"}': ("invalid", None),
        '{"id":1,"text":5}': ("invalid", None),
        '{"id":1,"text":"x"': ("invalid", None),
        '{"id":1,"text":"x",}': ("invalid", None),
        '{"id":1,"text":"x"}{"id":2,"text":"y"}': ("invalid", None),
        '{"id":1,"text":"x"},"end of document"': ("invalid", None),
        '{"id":1,"text":"x"},"end of document"]': ("invalid", None),
        '{"id":1,"text":"x"},0]': ("invalid", None),
        "{'id':1,'text':'x'}": ("invalid", None),
        '[{"id":1,"text":"x"}]': ("invalid", None),
        "\xa0": ("invalid", None),
    }
    decoded = decode(spark, data_folder, expected)
    assert {
        line: (row["kind"], row["message_id"]) for line, row in decoded.items()
    } == expected


def test_invalid_fields_become_null_without_affecting_other_fields(spark, data_folder):
    valid_line = '{"user":{"id":2},"lang":"fr","text":"\\u00e9 \\ud83d\\ude00","created_at":"2025-03-01T00:00:05Z","id":1}'
    malformed_line = (
        '{"id":1,"text":"x","lang":3,"user":[2],"created_at":"2025-02-30T00:00:00Z"}'
    )
    decoded = decode(spark, data_folder, [valid_line, malformed_line])
    fields = ("text", "lang", "author_id", "created_at")
    assert [decoded[valid_line][name] for name in fields] == [
        "é \U0001f600",
        "fr",
        2,
        at(5),
    ]
    assert [decoded[malformed_line][name] for name in fields] == ["x", None, None, None]


def test_duplicate_json_keys_use_last_value_in_default_session(spark, data_folder):
    expected = {
        '{"id":3,"text":"#a","ext":{"u":1,"u":1}}': ("message", 3, "#a"),
        '{"x":1,"delete":{"id":4,"by":1,"by":2},"x":2}': ("delete", 4, None),
        '{"id":5,"text":"first","id":6,"text":"last"}': ("message", 6, "last"),
    }
    decoded = decode(spark.newSession(), data_folder, expected)
    assert {
        line: (row["kind"], row["message_id"], row["text"])
        for line, row in decoded.items()
    } == expected


@pytest.mark.parametrize(
    "query",
    [relay_payload_audit, relay_payload_entries, first_idle_stop, relay_forwarding],
)
def test_accepts_payloads_with_duplicate_unknown_keys(spark, data_folder, query):
    leaderboard = '[{"tag":"#a","count":2,"x":1,"x":2}]'
    payloads = {
        "topTags": leaderboard,
        "topTagByLangs": f'[{{"y":[],"lang":"en","y":{{}},"topTags":{leaderboard}}}]',
    }
    log = [
        {
            "log_id": log_id,
            "relay_id": 1,
            "received_at": at(0),
            "event": event,
            "payload": payload,
        }
        for log_id, (event, payload) in enumerate(payloads.items())
    ]
    data_dir = data_folder(relay_log=log)
    assert_matches_definition(
        query(spark.newSession(), data_dir).toArrow(), query, data_dir
    )


def test_parses_broker_records_into_messages(spark):
    records = [
        (0, 7, b'{"id":5,"text":"#a","lang":"en"}'),
        (1, 7, b"\xff\xfe"),
        (1, 8, None),
    ]
    schema = "partition int, offset long, value binary, timestamp timestamp"
    lines_df = lines_from_records(
        create_df(spark, schema, [(*record, at(3)) for record in records])
    )
    assert lines_df.select("line_id").distinct().count() == 3
    populated_fields = {
        "message_id": 5,
        "received_at": at(3),
        "lang": "en",
        "text": "#a",
    }
    null_fields = dict.fromkeys(
        ["created_at", "author_id", "repost_of", "reply_to", "place"]
    )
    assert collect_records(messages_from_lines(lines_df)) == [
        populated_fields | null_fields
    ]


def test_lists_preserve_order_and_invalid_entries(spark, data_folder):
    payload = '[7,{"lang":"en","topTags":[{"count":1,"tag":"#a"},null,{"tag":1,"count":9},{"tag":"#a","count":"2"}]}]'
    log = [
        {
            "log_id": 1,
            "relay_id": 1,
            "received_at": at(0),
            "event": "topTagByLangs",
            "payload": payload,
        }
    ]
    lists_df = read_lists(spark, data_folder(relay_log=log)).select(
        "element_no", "lang", entries(col("raw"))
    )
    assert sorted(lists_df.collect()) == [
        (1, None, None),
        (2, "en", [Row("#a", 1), Row(None, None), Row(None, 9), Row("#a", None)]),
    ]
