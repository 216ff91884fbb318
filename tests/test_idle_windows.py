"""Windows of a topic with quiet stretches: closed by received rows alone, once each."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from driftline.plans.streams import windowed_counts_idle_flush
from driftline.sources.messages import HEARTBEAT_KEY, SPARSE_TOPIC, keyed_messages, read_message_stream
from driftline.streaming.windows import ClosedWindowProcessor
from tests import brute as B
from tests.compare import assert_same

MINUTE = 60_000_000


def expected(data_dir):
    """Each window's closing minute found by looking through all rows in order of receipt."""
    rows = sorted(((B.us(r["received_at"]), B.us(r["publish_time"]), B.key_of(B.text_of(r["payload"]))) for r in B.rows(data_dir, "sparse_messages")))
    firsts, latest = [], None
    for received, published, _ in rows:
        if latest is None or published > latest:
            latest = published
            firsts.append((published, received // MINUTE * MINUTE))
    counts = Counter()
    for received, published, key in rows:
        start = published // (5 * MINUTE) * 5 * MINUTE
        closed = next((minute for at, minute in firsts if at >= start + 7 * MINUTE), None)
        if closed is not None and received // MINUTE * MINUTE <= closed and key != "__heartbeat__":
            counts[start, start + 5 * MINUTE, key, closed] += 1
    return [(start, end, key, n, closed) for (start, end, key, closed), n in counts.items()]


def split(data_dir, folder, cuts):
    """The topic as files cut at given shares of its rows, in order of receipt."""
    table = pq.read_table(f"{data_dir}/sparse_messages.parquet").sort_by("received_at")
    edges = [0, *(int(table.num_rows * c) for c in cuts), table.num_rows]
    os.makedirs(folder)
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        yield k, table.slice(a, b - a)


def test_equals_the_rule(spark, tables, scratch):
    found = windowed_counts_idle_flush(spark, tables, run_dir=f"{scratch}/run")
    assert found.columns == ["window_start", "window_end", "key", "n", "closed_at"]
    want = expected(tables)
    assert want
    assert_same(found, want)


def test_restarts_neither_lose_nor_repeat_windows(spark, sf01, scratch):
    folder = f"{scratch}/tables/sparse_messages.parquet"
    for k, part in split(sf01, folder, (0.2, 0.201, 0.5, 0.8)):
        pq.write_table(part, f"{folder}/part-{k}.parquet")
        found = windowed_counts_idle_flush(spark, f"{scratch}/tables", run_dir=f"{scratch}/run")
        assert found.count() == found.select("window_start", "key").distinct().count()
        assert_same(found, expected(f"{scratch}/tables"))


@pytest.mark.parametrize("last_minute,n", [(6, 0), (7, 1)])
def test_only_a_late_enough_row_closes_a_window(spark, scratch, last_minute, n):
    # Made-up topic: one reading, then a heartbeat shortly before or at the closing time, then silence.
    schema = pq.read_schema(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "sparse_messages.parquet"))
    times = [0, last_minute * MINUTE]
    rows = {
        "message_id": ["1", "2"], "topic": ["sparse-readings"] * 2, "publish_time": pa.array(times), "received_at": pa.array(times),
        "payload": [b"a, 1", b"__heartbeat__, 1"], "attributes": [None, None],
    }
    os.makedirs(f"{scratch}/tables")
    pq.write_table(pa.table(rows).cast(schema), f"{scratch}/tables/sparse_messages.parquet")
    assert windowed_counts_idle_flush(spark, f"{scratch}/tables", run_dir=f"{scratch}/run").count() == n


def test_state_folders_stay_few(spark, sf01, scratch):
    folder = f"{scratch}/topic"
    for k, part in split(sf01, folder, [c / 8 for c in range(1, 8)]):
        pq.write_table(part, f"{folder}/part-{k}.parquet")
        os.utime(f"{folder}/part-{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    processor = ClosedWindowProcessor(f"{scratch}/windows", f"{scratch}/state", heartbeat_key=HEARTBEAT_KEY)
    rows = keyed_messages(read_message_stream(spark, folder, max_files_per_trigger=1), SPARSE_TOPIC)
    query = rows.writeStream.foreachBatch(processor).option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    processor.flush(spark)
    for name in ("open", "watermark"):
        assert len([f for f in os.listdir(f"{scratch}/state/{name}") if f.startswith("batch_id=")]) == 2
    assert_same(processor.windows(spark), expected(sf01))
    counted = processor.metrics(spark).first()
    readings = sum(B.key_of(B.text_of(r["payload"])) != HEARTBEAT_KEY for r in B.rows(sf01, "sparse_messages"))
    assert counted["rows"] == readings and counted["late_rows"] > 0
