"""Batch analytics over the message table.

Every job reads ``messages`` from ``data_dir`` with the declared schema and
returns a DataFrame. Times are bucketed on epoch microseconds, so results do
not depend on the session time zone.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime, timezone
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.text import is_utf8, message_text, parse_int32_lenient, parse_long_ascii, second_field
from driftline.functions.times import epoch_floor, parse_utc_millis_text
from driftline.operators.ordering import sequence_numbers
from driftline.operators.sessions import sessionize
from driftline.operators.windows import format_window_row, window_counts
from driftline.sinks.tables import save_side_table
from driftline.sources.messages import BULK_TOPIC, PLAY_TOPIC, keyed_messages, read_messages
from driftline.sources.sequences import bounded_sequence as _range
from driftline.storage import new_run_dir


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_messages(read_messages(spark, data_dir))


def windowed_counts_batch(spark: SparkSession, data_dir: str, size: str = "5 minutes") -> DataFrame:
    """Replay the keyed topic as a batch: rows per 5-minute window and key, typed and as text."""
    counts = window_counts(_keyed(spark, data_dir).select("publish_time", "key"), "publish_time", size)
    return format_window_row(counts).select(
        "window_start",
        "window_end",
        "key",
        "n",
        "event_timestamp",
        "start_window_timestamp",
        "end_window_timestamp",
        "message",
    )


def sliding_window_counts(spark: SparkSession, data_dir: str, size: str = "60 seconds", slide: str = "30 seconds") -> DataFrame:
    """Rows per key in overlapping windows of ``size`` starting every ``slide``."""
    return window_counts(_keyed(spark, data_dir).select("publish_time", "key"), "publish_time", size, slide)


def sliding_window_counts_2m(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_window_counts(spark, data_dir, "2 minutes", "30 seconds")


def count_per_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct key over the whole keyed topic (map-side combined)."""
    return _keyed(spark, data_dir).groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def first_field_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(spark, data_dir).select("message_id", "received_at", "key")


def int_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second comma field as a 32-bit integer (any script's digits), and back to text."""
    k = _keyed(spark, data_dir)
    n = parse_int32_lenient(second_field("text"))
    return k.select("message_id", "received_at", n.alias("n")).withColumn("n_text", F.col("n").cast("string"))


def payload_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    size = F.octet_length("payload")
    return (
        read_messages(spark, data_dir)
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("payload").isNull()).alias("null_payloads"),
            F.count_if(size == 0).alias("empty_payloads"),
            F.min(size).cast("bigint").alias("min_bytes"),
            F.max(size).cast("bigint").alias("max_bytes"),
            F.avg(size).alias("mean_bytes"),
        )
    )


def windowed_counts_by_ts_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute counts per key on the publisher's ``ts`` attribute, else publish time."""
    k = _keyed(spark, data_dir)
    event_time = F.coalesce(parse_utc_millis_text(F.col("attributes").getItem("ts")), F.col("publish_time"))
    counts = window_counts(k.select(event_time.alias("event_time"), "key"), "event_time", "5 minutes")
    return counts.select("window_start", "key", "n")


PLAY_FIELDS = "kind string, points bigint"


def play_event_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and points per hour and event kind, each message counted once."""
    m = read_messages(spark, data_dir).where(F.col("topic") == PLAY_TOPIC)
    parsed = F.from_json(message_text("payload"), PLAY_FIELDS, {"mode": "PERMISSIVE"})
    # Parsed first, so that removing redeliveries shuffles two small fields and no payload.
    ev = m.select("message_id", epoch_floor("publish_time", 3600).alias("hour"), parsed.alias("j")).select("message_id", "hour", "j.*")
    return ev.dropDuplicates(["message_id"]).groupBy("hour", "kind").agg(
        F.count(F.lit(1)).alias("events"), F.sum("points").cast("bigint").alias("points")
    )


def key_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry of keys: first and last publish time, rows, and distinct messages."""
    k = _keyed(spark, data_dir)
    per_id = k.groupBy("key", "message_id").agg(
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_id.groupBy("key").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
    )


WEEK_START = datetime(2025, 6, 2, tzinfo=timezone.utc)
WEEK_END = datetime(2025, 6, 9, tzinfo=timezone.utc)


def key_rate_anomalies(
    spark: SparkSession,
    data_dir: str,
    period_start: datetime = WEEK_START,
    period_end: datetime = WEEK_END,
    window_seconds: int = 300,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Windows where a key's count is more than ``z_threshold`` deviations above its norm.

    Mean and population deviation run over every window of the period,
    windows without the key counting zero; the zeros never need to be
    materialised because only sums of n and n squared are needed.
    """
    n_windows = int((period_end - period_start).total_seconds() // window_seconds)
    k = _keyed(spark, data_dir).where(
        (F.col("publish_time") >= F.lit(period_start)) & (F.col("publish_time") < F.lit(period_end))
    )
    per_window = k.groupBy("key", epoch_floor("publish_time", window_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("key")
    mean = F.sum("n").over(w) / F.lit(n_windows)
    var = F.sum(F.col("n") * F.col("n")).over(w) / F.lit(n_windows) - F.col("mean") * F.col("mean")
    scored = (
        per_window.withColumn("mean", mean)
        .withColumn("stddev", F.sqrt(F.greatest(var, F.lit(0.0))))
        .withColumn("z", F.when(F.col("stddev") > 0, (F.col("n") - F.col("mean")) / F.col("stddev")))
    )
    return scored.where((F.col("stddev") > 0) & (F.col("z") > z_threshold)).select(
        "key", "window_start", "n", "mean", "stddev", "z"
    )


def bulk_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-feed payloads as typed ``qtr, sales, year``, or a reason they do not fit."""
    m = read_messages(spark, data_dir).where(F.col("topic") == BULK_TOPIC)
    fields = F.split(message_text("payload"), ",", -1)
    sales = parse_long_ascii(F.get(fields, 1))
    three = F.size(fields) == 3
    ok = three & sales.isNotNull()
    return m.select(
        "message_id",
        "received_at",
        F.when(ok, F.get(fields, 0)).alias("qtr"),
        F.when(ok, sales).alias("sales"),
        F.when(ok, F.get(fields, 2)).alias("year"),
        F.when(~three, F.lit("not_three_fields")).when(~ok, F.lit("bad_sales")).alias("reason"),
    )


def mark_every_nth(spark: SparkSession, data_dir: str, every: int = 1_000_000) -> DataFrame:
    """Number all messages in arrival order and tag every ``every``-th one ``mark``."""
    m = read_messages(spark, data_dir).select("received_at", "message_id", message_text("payload").alias("message"))
    numbered = sequence_numbers(m, ["received_at", "message_id"], "seq")
    return numbered.select(
        "seq",
        "message",
        F.when(F.pmod("seq", F.lit(every)) == 0, F.lit("mark")).otherwise(F.lit("testing")).alias("testing"),
    )


def bulk_feed_size(spark: SparkSession, data_dir: str) -> int:
    """Number of bulk-feed rows: the length of the sequence standing in for that stream."""
    return read_messages(spark, data_dir).where(F.col("topic") == BULK_TOPIC).count()


def bounded_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence 0 .. B-1, one value per bulk-feed message."""
    return _range(spark, 0, bulk_feed_size(spark, data_dir))


def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and minute the messages published, first received, and still waiting at the minute's end.

    Every minute from a topic's first publish or receipt to its last has a
    row. After the first step, work grows with the minutes, not the messages.
    """
    times = read_messages(spark, data_dir).groupBy("topic", "message_id").agg(F.min("publish_time").alias("published"), F.min("received_at").alias("received"))
    published, received = epoch_floor("published", 60), epoch_floor("received", 60)
    # A message waits from the minute it is published in until the one it is received in.
    events = F.array(
        F.struct(published.alias("minute"), F.lit(1).alias("published"), F.lit(0).alias("received"), F.lit(1).alias("waiting")),
        F.struct(received.alias("minute"), F.lit(0).alias("published"), F.lit(1).alias("received"), F.lit(0).alias("waiting")),
        F.struct(F.greatest(published, received).alias("minute"), F.lit(0).alias("published"), F.lit(0).alias("received"), F.lit(-1).alias("waiting")),
    )
    changes = times.select("topic", F.inline(events)).groupBy("topic", "minute").agg(*[F.sum(c).alias(c) for c in ("published", "received", "waiting")])
    minutes = F.sequence(F.min("minute"), F.max("minute"), F.expr("INTERVAL 1 MINUTE"))
    axis = changes.groupBy("topic").agg(minutes.alias("minutes")).select("topic", F.explode("minutes").alias("minute"))
    counts = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("published", "received", "waiting")}
    backlog = F.sum("waiting").over(Window.partitionBy("topic").orderBy("minute"))
    return axis.join(changes, ["topic", "minute"], "left").withColumns(counts).select("minute", "topic", "published", "received", backlog.alias("backlog"))


SUBSCRIPTION_BACKLOG_SQL = """
WITH times AS (
  SELECT topic, epoch_us(min(publish_time)) // 60000000 AS p, epoch_us(min(received_at)) // 60000000 AS r
  FROM messages GROUP BY topic, message_id),
axis AS (
  SELECT topic, unnest(range(least(min(p), min(r)), greatest(max(p), max(r)) + 1)) AS m FROM times GROUP BY topic),
published AS (SELECT topic, p AS m, count(*) AS n FROM times GROUP BY ALL),
received AS (SELECT topic, r AS m, count(*) AS n FROM times GROUP BY ALL),
taken AS (SELECT topic, greatest(p, r) AS m, count(*) AS n FROM times GROUP BY ALL)
SELECT make_timestamp(m * 60000000) AS minute, topic, coalesce(published.n, 0) AS published, coalesce(received.n, 0) AS received,
       sum(coalesce(published.n, 0) - coalesce(taken.n, 0)) OVER (PARTITION BY topic ORDER BY m)::BIGINT AS backlog
FROM axis LEFT JOIN published USING (topic, m) LEFT JOIN received USING (topic, m) LEFT JOIN taken USING (topic, m)
"""


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and publish hour: messages, deliveries, repeated ids and exact copies.

    Rows of one message with the same receipt time are copies, so no payload is read.
    """
    m = read_messages(spark, data_dir).withColumn("hour", epoch_floor("publish_time", 3600))
    rows = m.groupBy("topic", "hour", "message_id", "received_at").agg(F.count(F.lit(1)).alias("_c"))
    per_id = rows.groupBy("topic", "hour", "message_id").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_id.groupBy("hour", "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_rows").cast("bigint").alias("deliveries"),
        F.count_if(F.col("_rows") >= 2).alias("repeated"),
        F.sum(F.col("_rows") - F.col("_distinct")).cast("bigint").alias("exact_copies"),
    )


# Upper edges (seconds, exclusive) of the arrival-delay buckets, with their labels; the last bucket is open.
DELAY_BUCKETS = ((1, "<1s"), (10, "1-10s"), (60, "10-60s"), (120, "1-2min"), (360, "2-6min"), (3600, "6min-1h"), (10800, "1-3h"))
LAST_DELAY_BUCKET = ">=3h"


def arrival_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per topic by delay from publish to receipt, in fixed buckets.

    Every delivery counts (redeliveries included), since each one reaches the
    window job. The share of rows beyond a bucket edge is what the window
    job's watermark delay trades off against.
    """
    m = read_messages(spark, data_dir)
    delay_us = F.unix_micros("received_at") - F.unix_micros("publish_time")
    bucket, order = None, None
    for i, (edge, label) in enumerate(DELAY_BUCKETS):
        cond = delay_us < F.lit(edge * 1_000_000)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    bucket = bucket.otherwise(F.lit(LAST_DELAY_BUCKET))
    order = order.otherwise(F.lit(len(DELAY_BUCKETS)))
    counts = m.groupBy("topic", order.alias("bucket_order"), bucket.alias("delay_bucket")).agg(F.count(F.lit(1)).alias("deliveries"))
    total = F.sum("deliveries").over(Window.partitionBy("topic"))
    return counts.select(
        "topic",
        F.col("bucket_order").cast("int").alias("bucket_order"),
        "delay_bucket",
        "deliveries",
        (F.col("deliveries") / total).alias("share"),
    )


def delivery_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, p95 and p99 of first-delivery latency (ms) per topic and publish hour."""
    m = read_messages(spark, data_dir)
    first = m.groupBy("message_id").agg(
        F.first("topic").alias("topic"), F.min("publish_time").alias("publish_time"), F.min("received_at").alias("r")
    )
    lat = first.select(
        "topic",
        epoch_floor("publish_time", 3600).alias("hour"),
        ((F.unix_micros("r") - F.unix_micros("publish_time")) / F.lit(1000.0)).alias("ms"),
    )
    q = F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy("hour", "topic").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "hour", "topic", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_keys_per_window(spark: SparkSession, data_dir: str, lg_nominal_entries: int = 14) -> DataFrame:
    """Exact rows and a theta-sketch estimate of distinct keys per 5-minute window.

    A theta sketch is exact while a window has fewer distinct keys than its
    nominal size (2^14 here) and beyond that keeps a bounded sample with
    about 1/sqrt(2^14) relative error; sketches merge across tasks, so the
    shuffle carries one bounded sketch per window and task.
    """
    k = _keyed(spark, data_dir)
    return k.groupBy(epoch_floor("publish_time", 300).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        # The sketch ignores empty strings, and the empty key is a key: prefix every key.
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("k"), "key"), lg_nominal_entries)).alias("n_keys"),
    )


def _key_counts(k: DataFrame, bucket_seconds: int, bucket_col: str) -> DataFrame:
    return k.groupBy(epoch_floor("publish_time", bucket_seconds).alias(bucket_col), "key").agg(
        F.count(F.lit(1)).alias("n")
    )


def top_keys_per_window(spark: SparkSession, data_dir: str, k_top: int = 3) -> DataFrame:
    """The ``k_top`` busiest keys per 5-minute window, ties by key in code-point order."""
    counts = _key_counts(_keyed(spark, data_dir), 300, "window_start")
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("n"), F.asc("key")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k_top).select(
        "window_start", F.col("rank").cast("int").alias("rank"), "key", "n"
    )


def hot_key_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the busiest key, its rows, the hour's rows and its share."""
    counts = _key_counts(_keyed(spark, data_dir), 3600, "hour")
    top = counts.groupBy("hour").agg(
        F.min_by(F.struct("key", "n"), F.struct(-F.col("n"), F.col("key"))).alias("_top"),
        F.sum("n").cast("bigint").alias("total"),
    )
    return top.select(
        "hour",
        F.col("_top.key").alias("top_key"),
        F.col("_top.n").alias("top_n"),
        "total",
        (F.col("_top.n") / F.col("total")).alias("share"),
    )


def heavy_hitters_approx(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of keyed rows, with their estimated counts and share.

    One pass: a sketch of frequent items per task, merged into one. Tracking
    10,000 items, it overestimates a count by 0.04% of all rows at most.
    """
    found = _keyed(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(key, {ceil(1 / min_share) + 10}, 10000)").alias("top")
    )
    return found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(min_share) * F.col("total")).select(
        F.col("t.item").alias("key"), F.col("t.count").alias("n_est"), (F.col("t.count") / F.col("total")).alias("share")
    )


def key_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 600) -> DataFrame:
    """Sessions per key split at gaps of at least ``gap_seconds`` of publish time."""
    return sessionize(_keyed(spark, data_dir), "key", "publish_time", gap_seconds)


def classify_payloads(messages: DataFrame) -> DataFrame:
    """Add ``reason``: null_payload, empty_payload, invalid_utf8, or null when the row passes."""
    p = F.col("payload")
    return messages.withColumn(
        "reason",
        F.when(p.isNull(), F.lit("null_payload"))
        .when(F.octet_length(p) == 0, F.lit("empty_payload"))
        .when(~is_utf8(p), F.lit("invalid_utf8")),
    )


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


def payload_quarantine(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every message with what is wrong with its payload; the run's quarantine table holds those with a reason."""
    checked = classify_payloads(read_messages(spark, data_dir))
    bad = checked.where(F.col("reason").isNotNull())
    save_side_table(bad, "quarantine", run_dir or new_run_dir(spark, "payload_quarantine"), QUARANTINE_SCHEMA)
    return checked.select("message_id", "received_at", "topic", "reason")


def attribute_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and attribute name: rows carrying it and its exact distinct values."""
    m = read_messages(spark, data_dir).select("topic", F.explode("attributes").alias("name", "value"))
    return m.groupBy("topic", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("value").alias("distinct_values")
    )


def event_ts_skew(spark: SparkSession, data_dir: str, max_skew_seconds: int = 60) -> DataFrame:
    """Per topic and hour: rows, rows with a ts attribute, unreadable ts, and skewed ts."""
    m = read_messages(spark, data_dir)
    ts_text = F.col("attributes").getItem("ts")
    has_ts = F.coalesce(F.map_contains_key("attributes", F.lit("ts")), F.lit(False))
    ts = parse_utc_millis_text(ts_text)
    skew_us = F.abs(F.unix_micros("publish_time") - F.unix_micros(ts))
    return m.groupBy(epoch_floor("publish_time", 3600).alias("hour"), "topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_ts).alias("with_ts"),
        F.count_if(has_ts & ts.isNull()).alias("unreadable"),
        F.count_if(ts.isNotNull() & (skew_us > F.lit(max_skew_seconds * 1_000_000))).alias("skewed"),
    )


@F.pandas_udf(T.StringType())
def _fold_key(keys: pd.Series) -> pd.Series:
    """NFKC normal form, then full Unicode case folding."""
    return keys.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).casefold())


def key_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded keys reached from two or more distinct raw keys.

    Folding runs in Python, but only once per distinct raw key after a
    map-side combined count, never per message.
    """
    per_key = _keyed(spark, data_dir).groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    folded = per_key.withColumn("folded_key", _fold_key("key"))
    return (
        folded.groupBy("folded_key")
        .agg(F.array_sort(F.collect_list("key")).alias("variants"), F.sum("rows").cast("bigint").alias("rows"))
        .where(F.size("variants") >= 2)
    )


# Reference SQL (DuckDB dialect) over a view of messages, used to check the jobs above.
PAYLOAD_SIZE_PROFILE_SQL = """
SELECT topic, count(*)::BIGINT AS rows, count(*) FILTER (WHERE payload IS NULL)::BIGINT AS null_payloads,
       count(*) FILTER (WHERE octet_length(payload) = 0)::BIGINT AS empty_payloads,
       min(octet_length(payload))::BIGINT AS min_bytes, max(octet_length(payload))::BIGINT AS max_bytes,
       avg(octet_length(payload))::DOUBLE AS mean_bytes
FROM messages GROUP BY topic
"""

ATTRIBUTE_CENSUS_SQL = """
SELECT topic, e.key AS name, count(*)::BIGINT AS rows, count(DISTINCT e.value)::BIGINT AS distinct_values
FROM (SELECT topic, unnest(map_entries(attributes)) AS e FROM messages WHERE attributes IS NOT NULL)
GROUP BY ALL
"""

HOUR_SQL = "make_timestamp((epoch_us(publish_time) // 3600000000) * 3600000000)"

REDELIVERY_REPORT_SQL = f"""
WITH per_id AS (
  SELECT topic, {HOUR_SQL} AS hour, message_id, count(*) AS n_rows,
         count(DISTINCT (received_at, publish_time, payload, list_sort(map_entries(attributes))::VARCHAR, attributes IS NULL)) AS n_distinct
  FROM messages GROUP BY ALL)
SELECT hour, topic, count(*)::BIGINT AS messages, sum(n_rows)::BIGINT AS deliveries,
       count(*) FILTER (WHERE n_rows >= 2)::BIGINT AS repeated, sum(n_rows - n_distinct)::BIGINT AS exact_copies
FROM per_id GROUP BY ALL
"""

EVENT_TS_SKEW_SQL = f"""
WITH m AS (
  SELECT topic, {HOUR_SQL} AS hour, epoch_us(publish_time) AS p,
         coalesce(map_contains(attributes, 'ts'), false) AS has_ts,
         CASE WHEN regexp_full_match(attributes['ts'], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}Z')
              THEN epoch_us(try_strptime(attributes['ts'], '%Y-%m-%dT%H:%M:%S.%gZ')) END AS t
  FROM messages)
SELECT hour, topic, count(*)::BIGINT AS rows, count(*) FILTER (WHERE has_ts)::BIGINT AS with_ts,
       count(*) FILTER (WHERE has_ts AND t IS NULL)::BIGINT AS unreadable,
       count(*) FILTER (WHERE t IS NOT NULL AND abs(p - t) > 60000000)::BIGINT AS skewed
FROM m GROUP BY ALL
"""

ARRIVAL_DELAY_HISTOGRAM_SQL = """
WITH d AS (
  SELECT topic, epoch_us(received_at) - epoch_us(publish_time) AS us FROM messages),
b AS (
  SELECT topic,
         CASE WHEN us < 1000000 THEN 0 WHEN us < 10000000 THEN 1 WHEN us < 60000000 THEN 2 WHEN us < 120000000 THEN 3
              WHEN us < 360000000 THEN 4 WHEN us < 3600000000 THEN 5 WHEN us < 10800000000 THEN 6 ELSE 7 END AS bucket_order
  FROM d)
SELECT topic, bucket_order::INT AS bucket_order,
       ['<1s', '1-10s', '10-60s', '1-2min', '2-6min', '6min-1h', '1-3h', '>=3h'][bucket_order + 1] AS delay_bucket,
       count(*)::BIGINT AS deliveries, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM b GROUP BY topic, bucket_order
"""

BOUNDED_SEQUENCE_SQL = "SELECT range::BIGINT AS value FROM range((SELECT count(*) FROM messages WHERE topic = 'bulk-feed'))"
