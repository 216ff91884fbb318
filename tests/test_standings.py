"""Player standings: every message once, late events included, the same after restarts."""

import os

import pyarrow.parquet as pq

from driftline.plans.standings import player_standings
from tests import brute as B
from tests.compare import assert_same
from tests.test_play_events import expected as typed


def expected(data_dir):
    first = {}
    for r in sorted((r for r in B.rows(data_dir, "messages") if r["topic"] == "play-events"), key=lambda r: r["received_at"]):
        first.setdefault(r["message_id"], r)
    players = {}
    for r in first.values():
        event = typed(r["payload"])
        if event and event[1] is not None:
            players.setdefault(event[1], []).append((r["publish_time"], event[2], event[4]))
    for player, events in players.items():
        points = [p for _, _, p in events if p is not None]
        levels = [(at, level) for at, level, _ in events if level is not None]
        yield player, len(events), sum(points) if points else None, max(levels)[1] if levels else None, max(e[0] for e in events)


def test_standings_equal_the_rule(spark, tables, scratch):
    found = player_standings(spark, tables, run_dir=f"{scratch}/run")
    assert found.columns == ["player_id", "events", "points", "level", "last_seen"]
    assert_same(found, expected(tables))


def test_restart_with_more_events(spark, sf01, scratch):
    folder = f"{scratch}/tables/messages.parquet"
    os.makedirs(folder)
    table = pq.read_table(f"{sf01}/messages.parquet").sort_by("received_at")
    third = table.num_rows // 3
    for k in range(3):
        pq.write_table(table.slice(k * third, third if k < 2 else None), f"{folder}/part-{k}.parquet")
        found = player_standings(spark, f"{scratch}/tables", run_dir=f"{scratch}/run")
        assert_same(found, expected(f"{scratch}/tables"))
