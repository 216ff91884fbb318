"""Typed landing of game events, and publishing against the clock."""

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from driftline.plans.generate import timed_load_test
from driftline.plans.streams import DEAD_LETTER_SCHEMA, dead_letters, land_play_events, typed_play_events
from driftline.sources.messages import ENVELOPE_SCHEMA, read_message_stream
from tests import brute as B
from tests.compare import assert_same


class Number(str):
    """A JSON number as written."""


def expected(payload):
    """The typed values of a payload, or None if it is not one JSON object."""
    def refuse(_):
        raise ValueError

    try:
        event = json.loads(bytes(payload).decode(), parse_int=Number, parse_float=lambda x: [x], parse_constant=refuse)
    except (TypeError, ValueError):
        return None
    if not isinstance(event, dict):
        return None
    player = event.get("player") if isinstance(event.get("player"), dict) else {}

    def text(value):
        return value if type(value) is str else None

    def integer(value):
        return int(value) if isinstance(value, Number) and -(2**63) <= int(value) < 2**63 else None

    at = text(event.get("at"))
    at = datetime.strptime(at, "%Y-%m-%dT%H:%M:%S.%fZ") if at and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", at) else None
    player_id = str(player["id"]) if isinstance(player.get("id"), str) else None
    return text(event.get("event_id")), player_id, integer(player.get("level")), text(event.get("kind")), integer(event.get("points")), at


def test_strict_types(spark):
    # Made-up payloads, many of them deliberately broken.
    good = '{"event_id":"e","player":{"id":%s,"level":%s},"kind":"win","points":%s,"at":"2025-06-02T10:00:00.123Z","more":[1]}'
    texts = [good % v for v in [('"p"', "5", "5"), ("7", "5.0", "5e0"), ("7.0", '"5"', "-3"), ("12345678901234567890123", "9223372036854775807", "9223372036854775808"), ("null", "true", "[5]"), ("7e1", "{}", "-9223372036854775808")]]
    texts += ["{}", ' {"kind":""}\n', '{"KIND":"x","player":5,"at":"2025-06-02"}', "[]", "5", "null", "", "{", "{}x", "{} {}", "{},{}", "{}]", "{}],[{}", '{}}', '{},"a":{}', '{}],"a":[{}', '{"kind":"a" "b"}', "{'kind':1}", '{"points":05}', '{"points":NaN}', "[{}]"]
    rows = [(str(k), t.encode()) for k, t in enumerate(texts)] + [("null", None), ("latin", b'{"kind":"\xe9"}')]
    messages = spark.createDataFrame(rows, "message_id string, payload binary").withColumns(
        {"received_at": F.timestamp_micros(F.lit(0)), "attributes": F.create_map(F.lit("schema"), F.lit("v1"))}
    )
    found = {r["message_id"]: r for r in typed_play_events(messages).collect()}
    for key, payload in rows:
        want, got = expected(payload), found[key]
        assert got["readable"] == (want is not None), payload
        if want:
            assert tuple(got)[3:9] == want, payload


def test_events_and_dead_letters_hold_all_rows(spark, tables, scratch):
    found = land_play_events(spark, tables, run_dir=f"{scratch}/run")
    rows = [r for r in B.rows(tables, "messages") if r["topic"] == "play-events"]
    good = [(r["message_id"], r["received_at"], (B.attr_map(r["attributes"]) or {}).get("schema"), *want) for r in rows if (want := expected(r["payload"]))]
    assert_same(found, good)
    again = land_play_events(spark, tables, run_dir=f"{scratch}/run")
    assert again.count() == len(good)
    dead = dead_letters(spark, f"{scratch}/run")
    assert dead.schema == DEAD_LETTER_SCHEMA and dead.count() == len(rows) - len(good) > 0


@pytest.mark.parametrize("rate", [2_000, 3])
def test_load_is_paced_and_leaves_no_gap(spark, sf01, scratch, rate):
    report = timed_load_test(spark, sf01, run_dir=scratch, rate=rate, seconds=4).collect()
    assert [(r["second"], r["due"]) for r in report] == [(k, rate) for k in range(4)]
    total = 0
    for k, r in enumerate(report, 1):
        total += r["published"]
        assert r["backlog"] == k * rate - total >= 0
    topic = spark.read.parquet(f"{scratch}/topic")
    assert sorted(r["seq"] for r in topic.select("seq").collect()) == list(range(total)) and total
    assert read_message_stream(spark, f"{scratch}/topic", schema=ENVELOPE_SCHEMA).isStreaming
