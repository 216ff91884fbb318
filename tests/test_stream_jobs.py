"""Streaming jobs: brute-force results, batching independence, restarts, late data."""

import os
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftline.plans import streams as S
from driftline.sources.messages import MESSAGE_SCHEMA
from tests import brute as B
from tests.compare import assert_same

W5 = 300_000_000


@pytest.fixture(scope="module")
def msgs(tables):
    return B.rows(tables, "messages")


@pytest.fixture(scope="module")
def keyed(tables):
    return B.keyed(tables)


def expected_windows(keyed_rows):
    c = Counter()
    for r, ws, w, late in B.late_judgement(sorted(keyed_rows, key=lambda r: r["r"])):
        if not late:
            c[(ws, r["key"])] += 1
    return c


def window_text_rows(c):
    return [(B.fmt(ws + W5 - 1000), B.fmt(ws), B.fmt(ws + W5), k + str(n)) for (ws, k), n in c.items()]


COLS = ["event_timestamp", "start_window_timestamp", "end_window_timestamp", "message"]


def split_topic(tables, folder, parts):
    """Copy the message table into ``parts`` files cut at received_at boundaries (a landed topic)."""
    t = pq.read_table(os.path.join(tables, "messages.parquet"))
    t = t.sort_by([("received_at", "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def test_windowed_counts(spark, tables, keyed, scratch):
    df = S.windowed_counts(spark, tables, run_dir=scratch)
    assert_same(df, window_text_rows(expected_windows(keyed)), COLS)
    late = sum(1 for *_, x in B.late_judgement(sorted(keyed, key=lambda r: r["r"])) if x)
    assert S.windowed_counts_dropped(spark, scratch) == late
    formats = df.select("processing_timestamp").distinct().collect()
    assert all(len(r[0]) == 24 and r[0].endswith("Z") for r in formats)


def test_late_rows_and_counts(spark, tables, keyed, scratch):
    judged = B.late_judgement(sorted(keyed, key=lambda r: r["r"]))
    exp = [(r["message_id"], r["r"], r["key"], ws, w) for r, ws, w, late in judged if late]
    assert_same(S.late_rows(spark, tables, run_dir=os.path.join(scratch, "a")), exp)
    c = Counter((ws, r["key"]) for r, ws, w, late in judged if late)
    assert_same(S.late_counts_per_window(spark, tables, run_dir=os.path.join(scratch, "b")), [(w, k, n) for (w, k), n in c.items()])


def test_batching_does_not_change_results(spark, tables, keyed, scratch):
    from driftline.sources.messages import keyed_messages, read_message_stream
    from driftline.streaming.windows import WindowCountProcessor

    topic = os.path.join(scratch, "topic")
    split_topic(tables, topic, 7)
    proc = WindowCountProcessor(f"{scratch}/w", f"{scratch}/s", f"{scratch}/l")
    stream = keyed_messages(read_message_stream(spark, topic, max_files_per_trigger=1))
    q = stream.writeStream.foreachBatch(proc).option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start()
    q.awaitTermination()
    proc.flush(spark)
    assert_same(proc.windows(spark), window_text_rows(expected_windows(keyed)), COLS)


def test_restart_from_checkpoint(spark, tables, keyed, scratch):
    from driftline.sources.messages import keyed_messages, read_message_stream
    from driftline.streaming.windows import WindowCountProcessor

    staging = os.path.join(scratch, "staging")
    topic = os.path.join(scratch, "topic")
    paths = split_topic(tables, staging, 4)
    os.makedirs(topic)

    def run(flush):
        proc = WindowCountProcessor(f"{scratch}/w", f"{scratch}/s")
        stream = keyed_messages(read_message_stream(spark, topic))
        q = stream.writeStream.foreachBatch(proc).option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start()
        q.awaitTermination()
        if flush:
            proc.flush(spark)
        return proc

    for p in paths[:2]:
        os.link(p, os.path.join(topic, os.path.basename(p)))
    run(flush=False)
    for p in paths[2:]:
        os.link(p, os.path.join(topic, os.path.basename(p)))
    proc = run(flush=True)
    assert_same(proc.windows(spark), window_text_rows(expected_windows(keyed)), COLS)


def _msg(mid, key, n, publish, received):
    # Made-up keyed messages for the late-data scenario.
    return (mid, "keyed-readings", publish, received, f"{key}, {n}".encode(), {})


def test_late_data_rule(spark, scratch):
    from driftline.sources.messages import keyed_messages, read_message_stream
    from driftline.streaming.windows import WindowCountProcessor

    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    m = lambda mm, ss=0, us=0: t0 + timedelta(minutes=mm, seconds=ss, microseconds=us)
    files = [
        # received in minute 0..1
        [_msg("1", "A", 1, m(1), m(1)), _msg("2", "A", 2, m(4, 59, 999000), m(1, 1)), _msg("3", "A", 3, m(5), m(1, 2)), _msg("4", "B", 4, m(9), m(1, 3))],
        # received in minute 3: watermark is 00:09 - 2 min = 00:07
        [_msg("5", "A", 5, m(2), m(3)), _msg("6", "B", 6, m(6), m(3, 1))],
        # received in minute 4: watermark still 00:07
        [_msg("7", "A", 7, m(3), m(4))],
        # advances the watermark, never late itself
        [_msg("8", "Z", 8, m(30), m(6))],
    ]
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    for i, rows in enumerate(files):
        cols = list(zip(*rows))
        tbl = pa.table(
            {
                "message_id": pa.array(cols[0]),
                "topic": pa.array(cols[1]),
                "publish_time": pa.array(cols[2], pa.timestamp("us", tz="UTC")),
                "received_at": pa.array(cols[3], pa.timestamp("us", tz="UTC")),
                "payload": pa.array(cols[4], pa.binary()),
                "attributes": pa.array([list(a.items()) for a in cols[5]], pa.map_(pa.string(), pa.string())),
            }
        )
        p = os.path.join(topic, f"f{i}.parquet")
        pq.write_table(tbl, p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
    for per_trigger in (1, None):
        run = os.path.join(scratch, f"run-{per_trigger}")
        proc = WindowCountProcessor(f"{run}/w", f"{run}/s", f"{run}/l")
        stream = keyed_messages(read_message_stream(spark, topic, max_files_per_trigger=per_trigger))
        q = stream.writeStream.foreachBatch(proc).option("checkpointLocation", f"{run}/c").trigger(availableNow=True).start()
        q.awaitTermination()
        proc.flush(spark)
        got = {(r["start_window_timestamp"], r["message"]) for r in proc.windows(spark).collect()}
        assert got == {
            ("2024-01-01T00:00:00.000Z", "A2"),
            ("2024-01-01T00:05:00.000Z", "A1"),
            ("2024-01-01T00:05:00.000Z", "B2"),
            ("2024-01-01T00:30:00.000Z", "Z1"),
        }
        late = {(r["message_id"], str(r["watermark"])) for r in proc.late_rows(spark).collect()}
        assert late == {("5", "2024-01-01 00:07:00"), ("7", "2024-01-01 00:07:00")}


def test_windowed_counts_dedup(spark, tables, keyed, scratch):
    first = {}
    for r in sorted(keyed, key=lambda r: r["r"]):
        first.setdefault(r["message_id"], r)
    kept = sorted(first.values(), key=lambda r: r["r"])
    # Lateness is judged against all rows' publish times (copies share them).
    marks = {id(r): (ws, w, late) for r, ws, w, late in B.late_judgement(sorted(keyed, key=lambda r: r["r"]))}
    c = Counter()
    for r in kept:
        ws, w, late = marks[id(r)]
        if not late:
            c[(ws, r["key"])] += 1
    assert_same(S.windowed_counts_dedup(spark, tables, run_dir=scratch), [(ws, ws + W5, k, n) for (ws, k), n in c.items()])


def test_land_and_tap(spark, tables, msgs, keyed, scratch):
    exp = [("PubSubTesting",) * 4 + (B.text_of(r["payload"]),) for r in msgs]
    assert_same(S.land_messages(spark, tables, run_dir=os.path.join(scratch, "a")), exp)
    acc = defaultdict(lambda: [0, 0, 0])
    for r in msgs:
        a = acc[r["topic"]]
        a[0] += 1
        a[1] += len(r["payload"]) if r["payload"] is not None else 0
        a[2] += r["payload"] is None
    assert_same(S.tap_metrics(spark, tables, run_dir=os.path.join(scratch, "b")), [(t, *a) for t, a in acc.items()])
    run = os.path.join(scratch, "c")
    windows = S.land_and_count(spark, tables, run_dir=run)
    assert_same(windows, window_text_rows(expected_windows(keyed)), COLS)
    assert_same(S.landed_rows(spark, run), [("PubSubTesting",) * 4 + (r["text"],) for r in keyed])


def test_stateless_streams(spark, tables, msgs, scratch):
    assert_same(
        S.decode_messages(spark, tables, run_dir=os.path.join(scratch, "a")),
        [
            (r["message_id"], r["topic"], r["publish_time"], r["received_at"], B.text_of(r["payload"]), r["payload"] is not None and _valid(r["payload"]))
            for r in msgs
        ],
    )
    assert_same(
        S.land_messages_by_topic(spark, tables, run_dir=os.path.join(scratch, "b")),
        [(r["topic"], r["message_id"], r["publish_time"], B.text_of(r["payload"])) for r in msgs],
    )
    bulk = S.bulk_append(spark, tables, run_dir=os.path.join(scratch, "c")).collect()
    assert len(bulk) == sum(r["topic"] == "bulk-feed" for r in msgs)
    assert all(r["qtr"] == "1" and r["sales"] == 2 and len(r["year"]) == 24 for r in bulk)


def _valid(p):
    try:
        bytes(p).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_topic_minute_volume_and_dedup(spark, tables, msgs, scratch):
    acc = defaultdict(lambda: [0, 0])
    for r in msgs:
        a = acc[(B.floor_to(B.us(r["publish_time"]), 60_000_000), r["topic"])]
        a[0] += 1
        a[1] += len(r["payload"]) if r["payload"] is not None else 0
    assert_same(S.topic_minute_volume(spark, tables, run_dir=os.path.join(scratch, "a")), [(m, t, *a) for (m, t), a in acc.items()])
    first, deliveries = {}, Counter()
    for r in sorted(msgs, key=lambda r: B.us(r["received_at"])):
        first.setdefault(r["message_id"], r)
        deliveries[r["message_id"]] += 1
    exp = [
        (i, r["topic"], r["publish_time"], r["payload"], r["attributes"], r["received_at"], deliveries[i])
        for i, r in first.items()
    ]
    assert_same(S.dedup_messages(spark, tables, run_dir=os.path.join(scratch, "b")), exp)


def test_file_streams(spark, tables, scratch):
    text = B.rows(tables, "text_lines")
    assert_same(
        S.grep_files_stream(spark, tables, run_dir=os.path.join(scratch, "a")),
        [(B.label_of(r["line"]), r["file_name"], r["line_no"], r["line"]) for r in text],
    )
    contacts = B.rows(tables, "contact_lines")
    exp = []
    for r in contacts:
        f = B.java_split(r["line"])
        g = (f + [None, None, None])[:3]
        cnt = B.strict_long(g[2])
        if len(f) > 3 or (g[2] is not None and cnt is None):
            continue
        exp.append((r["file_name"], r["line_no"], g[0], g[1], cnt))
    assert_same(S.contacts_file_stream(spark, tables, run_dir=os.path.join(scratch, "b")), exp)


def test_sequences_and_replay(spark, tables, msgs, scratch):
    b = sum(r["topic"] == "bulk-feed" for r in msgs)
    st = S.stamp_sequence(spark, tables, run_dir=os.path.join(scratch, "a")).collect()
    assert sorted(r["value"] for r in st) == list(range(b))
    assert all(r["line"].split(" ")[0] == str(r["value"]) and len(r["line"].split(" ")[1]) == 24 for r in st)
    day0 = B.us(datetime(2025, 6, 4, tzinfo=timezone.utc))
    first = {}
    for r in sorted(msgs, key=lambda r: B.us(r["received_at"])):
        if day0 <= B.us(r["publish_time"]) < day0 + 86_400_000_000:
            first.setdefault(r["message_id"], r)
    exp = [(i, r["publish_time"], r["payload"], r["attributes"]) for i, r in first.items()]
    out = os.path.join(scratch, "topic")
    assert_same(S.message_replay(spark, tables, topic_dir=out), exp)
    assert_same(S.message_replay(spark, tables, topic_dir=out), exp)


def test_rate_sequence(spark, tables, msgs, scratch):
    start = time.time()
    rows = S.rate_sequence(spark, tables, run_dir=scratch).collect()
    r_total = len(msgs)
    assert sorted(r["value"] for r in rows) == list(range(r_total))
    t0 = min(r["timestamp"] for r in rows).replace(tzinfo=timezone.utc).timestamp()
    assert t0 >= start - 2
    for r in rows:
        assert abs(r["timestamp"].replace(tzinfo=timezone.utc).timestamp() - (t0 + r["value"] / 10_000)) <= 1.0


def test_landing_restarts_without_loss_or_repeats(spark, sf01, scratch):
    import shutil

    from driftline.plans import streams as S

    staging = os.path.join(scratch, "staging")
    folder = os.path.join(scratch, "landed-tables")
    paths = split_topic(sf01, staging, 3)
    os.makedirs(folder)
    run = os.path.join(scratch, "run")
    shutil.copy(paths[0], folder)
    os.rename(os.path.join(folder, os.path.basename(paths[0])), os.path.join(folder, "messages.parquet"))
    first = S.land_messages(spark, folder, run_dir=run).count()
    # More data lands under the same table name pattern: a second file in the folder.
    for i, p in enumerate(paths[1:]):
        shutil.copy(p, os.path.join(folder, f"later-{i}.parquet"))
    stream = S.read_message_stream(spark, folder, max_files_per_trigger=1)
    rows = S.landing_rows(stream)
    q = rows.writeStream.option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).toTable(S.run_table("landing", run))
    q.awaitTermination()
    total = spark.table(S.run_table("landing", run)).count()
    assert first == pq.read_metadata(paths[0]).num_rows
    assert total == sum(pq.read_metadata(p).num_rows for p in paths)


def test_spark_watermark_counts_on_time_data(spark, scratch):
    from driftline.operators.windows import watermarked_window_counts
    from driftline.sources.messages import keyed_messages, read_message_stream

    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    # Made-up on-time rows, then one far-future row that closes every earlier window.
    rows = [_msg(str(i), "AB"[i % 2], i, t0 + timedelta(seconds=37 * i), t0 + timedelta(seconds=37 * i)) for i in range(40)]
    rows.append(_msg("end", "Z", 0, t0 + timedelta(days=1), t0 + timedelta(days=1)))
    for j, chunk in enumerate((rows[:20], rows[20:40], rows[40:])):
        cols = list(zip(*chunk))
        tbl = pa.table(
            {
                "message_id": pa.array(cols[0]),
                "topic": pa.array(cols[1]),
                "publish_time": pa.array(cols[2], pa.timestamp("us", tz="UTC")),
                "received_at": pa.array(cols[3], pa.timestamp("us", tz="UTC")),
                "payload": pa.array(cols[4], pa.binary()),
                "attributes": pa.array([[] for _ in chunk], pa.map_(pa.string(), pa.string())),
            }
        )
        p = os.path.join(topic, f"f{j}.parquet")
        pq.write_table(tbl, p)
        os.utime(p, (1_700_000_000 + j, 1_700_000_000 + j))
    counts = watermarked_window_counts(keyed_messages(read_message_stream(spark, topic, max_files_per_trigger=1)), "publish_time", "5 minutes", "2 minutes")
    q = counts.writeStream.outputMode("append").format("memory").queryName("wm_counts").trigger(availableNow=True).start()
    q.awaitTermination()
    got = {(r["window_start"], r["key"]): r["n"] for r in spark.table("wm_counts").collect()}
    exp = Counter()
    for r in rows[:40]:
        ws = r[2].replace(minute=(r[2].minute // 5) * 5, second=0, tzinfo=None)
        exp[(ws, r[4].decode().split(",")[0])] += 1
    assert got == dict(exp)


def test_heartbeats_close_windows_without_output(spark, scratch):
    from driftline.sources.messages import keyed_messages, read_message_stream
    from driftline.streaming.windows import WindowCountProcessor

    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    m = lambda mm: t0 + timedelta(minutes=mm)
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    # Made-up rows: data in minute 1, then only heartbeats on a quiet stream.
    files = [[_msg("1", "A", 1, m(1), m(1))], [_msg("hb1", "~hb", 0, m(12), m(12))], [_msg("hb2", "~hb", 0, m(13), m(13))]]
    for i, rows in enumerate(files):
        cols = list(zip(*rows))
        tbl = pa.table(
            {
                "message_id": pa.array(cols[0]),
                "topic": pa.array(cols[1]),
                "publish_time": pa.array(cols[2], pa.timestamp("us", tz="UTC")),
                "received_at": pa.array(cols[3], pa.timestamp("us", tz="UTC")),
                "payload": pa.array(cols[4], pa.binary()),
                "attributes": pa.array([[] for _ in rows], pa.map_(pa.string(), pa.string())),
            }
        )
        p = os.path.join(topic, f"f{i}.parquet")
        pq.write_table(tbl, p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
    proc = WindowCountProcessor(f"{scratch}/w", f"{scratch}/s", heartbeat_key="~hb")
    stream = keyed_messages(read_message_stream(spark, topic, max_files_per_trigger=1))
    q = stream.writeStream.foreachBatch(proc).option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start()
    q.awaitTermination()
    # No flush: the heartbeats alone closed the window of minute 1.
    got = [(r["start_window_timestamp"], r["message"]) for r in proc.windows(spark).collect()]
    assert got == [("2024-01-01T00:00:00.000Z", "A1")]


def test_streams_read_tables_stored_as_folders(spark, sf01, scratch):
    from driftline.plans import streams as S

    tables = os.path.join(scratch, "tables")
    for t in ("messages", "text_lines"):
        spark.read.parquet(os.path.join(sf01, f"{t}.parquet")).repartition(3).write.parquet(os.path.join(tables, f"{t}.parquet"))
    expected = window_text_rows(expected_windows(B.keyed(sf01)))
    assert_same(S.windowed_counts(spark, tables, run_dir=os.path.join(scratch, "a")), expected, COLS)
    text = B.rows(sf01, "text_lines")
    assert_same(
        S.grep_files_stream(spark, tables, run_dir=os.path.join(scratch, "b")),
        [(B.label_of(r["line"]), r["file_name"], r["line_no"], r["line"]) for r in text],
    )


def test_dedup_across_micro_batches(spark, sf01, scratch):
    from driftline.sources.messages import keyed_messages, read_message_stream
    from driftline.streaming.receipts import FirstReceiptProcessor
    from driftline.streaming.windows import WindowCountProcessor

    topic = os.path.join(scratch, "topic")
    split_topic(sf01, topic, 9)
    msgs = B.rows(sf01, "messages")
    first, deliveries = {}, Counter()
    for r in sorted(msgs, key=lambda r: B.us(r["received_at"])):
        first.setdefault(r["message_id"], r)
        deliveries[r["message_id"]] += 1
    proc = FirstReceiptProcessor(f"{scratch}/r", f"{scratch}/d", f"{scratch}/s", 1800)
    stream = read_message_stream(spark, topic, max_files_per_trigger=1)
    q = stream.writeStream.foreachBatch(proc).option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start()
    q.awaitTermination()
    exp = [(i, r["topic"], r["publish_time"], r["payload"], r["attributes"], r["received_at"], deliveries[i]) for i, r in first.items()]
    assert_same(proc.result(spark).select("message_id", "topic", "publish_time", "payload", "attributes", "first_received_at", "deliveries"), exp)

    keyed = B.keyed(sf01)
    firsts = {}
    for r in sorted(keyed, key=lambda r: r["r"]):
        firsts.setdefault(r["message_id"], r)
    marks = {id(r): (ws, late) for r, ws, w, late in B.late_judgement(sorted(keyed, key=lambda r: r["r"]))}
    c = Counter((marks[id(r)][0], r["key"]) for r in firsts.values() if not marks[id(r)][1])
    wproc = WindowCountProcessor(f"{scratch}/w", f"{scratch}/ws", dedup_horizon_seconds=1800)
    q = keyed_messages(read_message_stream(spark, topic, max_files_per_trigger=1)).writeStream.foreachBatch(wproc).option(
        "checkpointLocation", f"{scratch}/wc"
    ).trigger(availableNow=True).start()
    q.awaitTermination()
    wproc.flush(spark)
    assert_same(wproc.windows(spark).select("window_start", "window_end", "key", "n"), [(ws, ws + W5, k, n) for (ws, k), n in c.items()])
