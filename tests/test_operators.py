"""Operators on small made-up inputs, odd cases included."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from driftline.operators.cells import changed_cells, current_cells, merge_cells
from driftline.operators.ordering import sequence_numbers
from driftline.operators.routing import collect_matches, group_lines, route_by_keyword
from driftline.operators.sessions import sessionize


def test_sequence_numbers_with_a_hot_timestamp(spark):
    # A third of the rows share one timestamp; numbering must still follow (ts, id) exactly.
    df = spark.range(0, 30000).select(
        F.timestamp_micros(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id"))).alias("ts"),
        F.format_string("m%06d", "id").alias("mid"),
    )
    out = sequence_numbers(df, ["ts", "mid"], num_partitions=7).select("seq", F.unix_micros("ts").alias("t"), "mid").collect()
    by_seq = sorted(out, key=lambda r: r.seq)
    assert [r.seq for r in by_seq] == list(range(1, 30001))
    assert [(r.t, r.mid) for r in by_seq] == sorted((r.t, r.mid) for r in out)


def test_sequence_numbers_tiny_and_empty(spark):
    one = spark.createDataFrame([("a", 5)], "k string, v int")
    assert [tuple(r) for r in sequence_numbers(one, ["v"], start=0).collect()] == [("a", 5, 0)]
    empty = spark.createDataFrame([], "k string, v int")
    assert sequence_numbers(empty, ["v"]).count() == 0


def test_sessions_cross_slices_and_ties(spark):
    base = datetime(2025, 6, 2)
    minutes = [0, 5, 14, 30, 31, 59, 61, 61, 75, 200, 209.99, 220]
    rows = [("hot", base + timedelta(minutes=m)) for m in minutes] + [("", base + timedelta(minutes=3))]
    df = spark.createDataFrame(rows, "key string, ts timestamp")
    got = sorted((r.key, r.session_start, r.session_end, r.n) for r in sessionize(df, "key", "ts", 600, bucket_seconds=1800).collect())
    m = lambda x: base + timedelta(minutes=x)
    assert got == [
        ("", m(3), m(13), 1),
        ("hot", m(0), m(24), 3),
        ("hot", m(30), m(41), 2),
        ("hot", m(59), m(71), 3),
        ("hot", m(75), m(85), 1),
        ("hot", m(200), m(219.99), 2),
        ("hot", m(220), m(230), 1),
    ]


def test_cells_ties_use_unsigned_bytes(spark):
    schema = "row_key binary, family string, qualifier string, value binary, version bigint"
    store = spark.createDataFrame(
        [(b"k", "cf", "q", b"\x7f", 5), (b"k", "cf", "q", b"\x80", 5), (b"k", "cf", "q", b"\xff", 4), (b"j", "cf", "q", b"a", 1)],
        schema,
    )
    cur = {bytes(r.row_key): (bytes(r.value), r.version, r.versions) for r in current_cells(store, with_versions=True).collect()}
    assert cur == {b"k": (b"\x80", 5, 3), b"j": (b"a", 1, 1)}
    new = spark.createDataFrame([(b"k", "cf", "q", b"\x81", 5), (b"n", "cf", "q", b"z", 9), (b"j", "cf", "q", b"a", 0)], schema)
    merged = {bytes(r.row_key): (bytes(r.value), r.version) for r in merge_cells(store, new).collect()}
    assert merged == {b"k": (b"\x81", 5), b"j": (b"a", 1), b"n": (b"z", 9)}
    again = {bytes(r.row_key): (bytes(r.value), r.version) for r in merge_cells(merge_cells(store, new), new).collect()}
    assert again == merged
    changes = {bytes(r.row_key): (r.old_value and bytes(r.old_value), bytes(r.new_value), r.change) for r in changed_cells(store, new).collect()}
    assert changes == {b"k": (b"\x80", b"\x81", "updated"), b"n": (None, b"z", "new")}


def test_grouping_on_empty_and_odd_lines(spark):
    empty = spark.createDataFrame([], "line string")
    assert collect_matches(empty).count() == 0
    lines = spark.createDataFrame([("",), ("retry timeout",), ("retry",), ("retry",), ("nothing",)], "line string")
    cm = [(r.position, r.term, r.n, sorted(r.lines)) for r in collect_matches(lines).collect()]
    assert cm == [(1, "timeout", 1, ["retry timeout"]), (2, "retry", 2, ["retry", "retry"]), (3, "denied", 0, [])]
    gl = {r.label: (r.n, sorted(r.lines)) for r in group_lines(route_by_keyword(lines)).collect()}
    assert gl == {"timeout": (1, ["retry timeout"]), "retry": (2, ["retry", "retry"]), "Unknown": (2, ["", "nothing"])}


def test_sequence_numbers_split_mass_copies(spark):
    # Made-up rows: half are exact copies of one row.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(F.col("id")).alias("t"),
        F.when(F.col("id") % 2 == 0, F.lit("same")).otherwise(F.format_string("x%05d", "id")).alias("mid"),
    )
    out = sequence_numbers(df, ["t", "mid"], num_partitions=8)
    sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 10000
    rows = sorted(out.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(1, 20001))
    assert [(r.t, r.mid) for r in rows] == sorted((r.t, r.mid) for r in rows)


def test_rate_anomalies_with_constant_counts(spark, scratch):
    # Made-up topic: one key with exactly one message in every window of a one-hour period.
    from datetime import datetime, timezone

    from driftline.plans import messages as M
    from driftline.sources.messages import MESSAGE_SCHEMA

    start = datetime(2025, 6, 2, tzinfo=timezone.utc)
    rows = [
        (str(i), "keyed-readings", start.replace(minute=5 * i), start.replace(minute=5 * i), b"steady, 1", {})
        for i in range(12)
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    df.write.parquet(f"{scratch}/messages.parquet")
    out = M.key_rate_anomalies(spark, scratch, period_start=start, period_end=start.replace(hour=1))
    assert out.count() == 0
