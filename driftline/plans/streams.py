"""Streaming jobs, run to the end of the available input and read back.

Each job reads its input as a stream with a declared schema, keeps a
checkpoint in a run folder under the session's checkpoint directory, and
writes through an exactly-once sink (Spark's file sink, or per-batch
folders replaced on a re-run). ``run_dir`` lets a caller reuse a folder to
restart a stopped job; the job then resumes from its checkpoint without
losing or repeating rows. With the default ``availableNow`` trigger a job
drains what has landed and stops; pass ``trigger`` to run continuously.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from driftline.functions.literals import empty_frame
from driftline.functions.text import is_utf8, message_text
from driftline.functions.times import epoch_floor, parse_utc_millis_text, utc_text
from driftline.operators.contacts import classify_contacts
from driftline.operators.routing import route_by_keyword
from driftline.operators.windows import WINDOW_ROW_COLUMNS
from driftline.sinks.tables import append_table, create_table_if_missing, register_folder_table, run_table
from driftline.sinks.topics import publish
from driftline.sources.lines import read_line_stream
from driftline.sources.messages import (
    BULK_TOPIC,
    ENVELOPE_SCHEMA,
    HEARTBEAT_KEY,
    PLAY_TOPIC,
    SPARSE_TOPIC,
    keyed_messages,
    read_message_stream,
    read_messages,
    stream_location,
)
from driftline.sources.sequences import paced_rate_stream
from driftline.sources.tables import table_path
from driftline.storage import new_run_dir
from driftline.streaming.batches import read_batches, run_until_offset, write_batch
from driftline.streaming.receipts import FirstReceiptProcessor
from driftline.streaming.windows import CLOSED_SCHEMA, LATE_SCHEMA, ClosedWindowProcessor, WindowCountProcessor

WINDOW_TABLE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in WINDOW_ROW_COLUMNS])
BULK_SCHEMA = T.StructType(
    [T.StructField("qtr", T.StringType()), T.StructField("sales", T.LongType()), T.StructField("year", T.StringType())]
)
PLACEHOLDER = "PubSubTesting"
# Files per micro-batch: bounds each batch (and the state work per batch) on large backlogs.
FILES_PER_BATCH = 1000


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def _messages_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    return read_message_stream(spark, table_path(data_dir, "messages"), max_files_per_trigger=max_files_per_trigger)


def _keyed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_messages(_messages_stream(spark, data_dir))


def stamp_bulk_rows(messages: DataFrame, clock=None) -> DataFrame:
    """One bulk row per message whatever its payload: qtr "1", sales 2, year the processing time as UTC text."""
    now = clock if clock is not None else F.current_timestamp()
    return messages.select(F.lit("1").alias("qtr"), F.lit(2).cast("bigint").alias("sales"), utc_text(now).alias("year"))


def _line_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """New landed line files of a table as a stream (one file, or a folder of files)."""
    folder, name = stream_location(spark, table_path(data_dir, table))
    return read_line_stream(spark, folder, glob=name, max_files_per_trigger=FILES_PER_BATCH)


def landing_rows(messages: DataFrame) -> DataFrame:
    """One landing row per delivered message: the text and four placeholder time columns."""
    lit = F.lit(PLACEHOLDER)
    return messages.select(
        lit.alias("event_timestamp"),
        lit.alias("processing_timestamp"),
        lit.alias("start_window_timestamp"),
        lit.alias("end_window_timestamp"),
        message_text("payload").alias("message"),
    )


def tap(messages: DataFrame, name: str = "tap") -> DataFrame:
    """Pass rows through unchanged while publishing row, byte and null-payload counts as metrics."""
    return messages.observe(
        name,
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("payload_bytes"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
    )


def land_messages(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land every delivered message, all topics, in a landing table through a counting tap."""
    run = run_dir or new_run_dir(spark, "land_messages")
    table = run_table("landing", run)
    create_table_if_missing(spark, table, WINDOW_TABLE_SCHEMA, f"{run}/landing")
    rows = landing_rows(tap(_messages_stream(spark, data_dir)))
    q = rows.writeStream.option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).toTable(table)
    run_to_end(q)
    return spark.table(table)


def bulk_append(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """One fixed-shape row per bulk-feed message, stamped with the processing time."""
    run = run_dir or new_run_dir(spark, "bulk_append")
    table = run_table("bulk", run)
    create_table_if_missing(spark, table, BULK_SCHEMA, f"{run}/bulk")
    rows = stamp_bulk_rows(_messages_stream(spark, data_dir).where(F.col("topic") == BULK_TOPIC))
    run_to_end(rows.writeStream.option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).toTable(table))
    return spark.table(table)


def _window_processor(run: str, late: bool = False, dedup_horizon: int | None = None) -> WindowCountProcessor:
    return WindowCountProcessor(
        out_dir=f"{run}/windows",
        state_dir=f"{run}/window-state",
        late_dir=f"{run}/late" if late else None,
        dedup_horizon_seconds=dedup_horizon,
    )


def _count_windows(stream: DataFrame, run: str, late: bool = False, dedup_horizon: int | None = None) -> WindowCountProcessor:
    return _run_windows(stream, run, _window_processor(run, late, dedup_horizon))


def _run_windows(stream: DataFrame, run: str, proc: WindowCountProcessor) -> WindowCountProcessor:
    rows = stream.select("message_id", "key", "publish_time", "received_at")
    run_to_end(rows.writeStream.foreachBatch(proc).option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    proc.flush(stream.sparkSession)
    return proc


def window_table(spark: SparkSession, run: str, folder: str) -> str:
    """The catalog table (declared window-row schema) over a run's window output folder."""
    name = run_table("windows", run)
    register_folder_table(spark, name, WINDOW_TABLE_SCHEMA, folder)
    return name


def windowed_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the keyed topic into 5-minute counts per key, dropping rows for closed windows.

    Rows land in a window table with the declared schema, created on first
    use; the result is that table read back.
    """
    run = run_dir or new_run_dir(spark, "windowed_counts")
    proc = _count_windows(_keyed_stream(spark, data_dir), run)
    return spark.table(window_table(spark, run, proc.out_dir))


def windowed_counts_idle_flush(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Count a topic with quiet stretches in 5-minute windows that close only when a received row closes them.

    Heartbeats close windows while no readings come, but are not counted.
    Closed windows land in a table, once each, with the minute they closed in.
    """
    run = run_dir or new_run_dir(spark, "windowed_counts_idle_flush")
    messages = read_message_stream(spark, table_path(data_dir, "sparse_messages"), max_files_per_trigger=FILES_PER_BATCH)
    proc = ClosedWindowProcessor(f"{run}/windows", f"{run}/window-state", heartbeat_key=HEARTBEAT_KEY)
    _run_windows(keyed_messages(messages, SPARSE_TOPIC), run, proc)
    name = run_table("closed_windows", run)
    register_folder_table(spark, name, CLOSED_SCHEMA, proc.out_dir)
    return spark.table(name)


def windowed_counts_dropped(spark: SparkSession, run_dir: str) -> int:
    """Rows a windowed-count run has dropped as late so far."""
    return WindowCountProcessor(f"{run_dir}/windows", f"{run_dir}/window-state").metrics(spark).collect()[0]["late_rows"] or 0


def late_rows(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every keyed message the window job drops as late, from its late-row side table."""
    run = run_dir or new_run_dir(spark, "late_rows")
    proc = _count_windows(_keyed_stream(spark, data_dir), run, late=True)
    name = run_table("late_rows", run)
    register_folder_table(spark, name, LATE_SCHEMA, proc.late_dir)
    return spark.table(name)


def late_counts_per_window(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    late = late_rows(spark, data_dir, run_dir)
    return late.groupBy("window_start", "key").agg(F.count(F.lit(1)).alias("dropped"))


def windowed_counts_dedup(spark: SparkSession, data_dir: str, run_dir: str | None = None, horizon_seconds: int = 1800) -> DataFrame:
    """Window counts counting each message id once (first receipt) and dropping late rows."""
    run = run_dir or new_run_dir(spark, "windowed_counts_dedup")
    proc = _count_windows(_keyed_stream(spark, data_dir), run, dedup_horizon=horizon_seconds)
    return proc.windows(spark).select("window_start", "window_end", "key", "n")


def _staged(rows: DataFrame, run: str, *partitions: str) -> DataFrame:
    """Write the new rows of a stream once, and return the written rows as a stream for any number of branches.

    A branch keeps a checkpoint of its own, so it can stop and restart alone.
    It takes all that is staged as one batch: files staged together have no
    order by arrival.
    """
    written = rows.writeStream.format("parquet").option("path", f"{run}/staged").option("checkpointLocation", f"{run}/staged-checkpoint")
    run_to_end(written.partitionBy(*partitions).trigger(availableNow=True).start())
    return rows.sparkSession.readStream.schema(rows.schema).parquet(f"{run}/staged")


def _land(rows: DataFrame, table: str, schema: T.StructType, folder: str) -> StreamingQuery:
    create_table_if_missing(rows.sparkSession, table, schema, f"{folder}/rows")
    return rows.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).toTable(table)


def land_and_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """One read of the keyed topic feeding two sinks: a landing table and window counts."""
    run = run_dir or new_run_dir(spark, "land_and_count")
    keyed = _keyed_stream(spark, data_dir).select("message_id", "key", "publish_time", "received_at", "payload")
    staged = _staged(keyed, run)
    landing = _land(landing_rows(staged), run_table("landing", run), WINDOW_TABLE_SCHEMA, f"{run}/landing-branch")
    windows = _count_windows(staged, f"{run}/count-branch")
    run_to_end(landing)
    return spark.table(window_table(spark, run, windows.out_dir))


def landed_rows(spark: SparkSession, run_dir: str) -> DataFrame:
    """The landing branch of a land_and_count run, read back."""
    return spark.table(run_table("landing", run_dir))


TOPIC_ROW_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)


def topic_folder(topic: str) -> str:
    """A folder name for a topic's table: letters, digits, dash and underscore kept."""
    return re.sub(r"[^A-Za-z0-9_-]", lambda m: f"%{ord(m.group(0)):02X}", topic)


def land_messages_by_topic(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Split one stream of all messages into one table per topic, and return the tables' union.

    The messages are read once. Each topic then lands through a query of its
    own, all at the same time. Messages without a topic share a table.
    """
    run = run_dir or new_run_dir(spark, "land_messages_by_topic")
    rows = _messages_stream(spark, data_dir).select("topic", "message_id", "publish_time", message_text("payload").alias("text"))
    staged = _staged(rows.withColumn("branch", F.concat(F.lit("topic-"), F.coalesce("topic", F.lit("")))), run, "branch")
    branches = [r["branch"] for r in spark.read.schema(staged.schema).parquet(f"{run}/staged").select("branch").distinct().collect()]
    tables, queries = [], []
    for branch in branches:
        folder = f"{run}/{topic_folder(branch)}"
        tables.append(run_table("topic", folder))
        queries.append(_land(staged.where(F.col("branch") == branch).drop("branch"), tables[-1], TOPIC_ROW_SCHEMA, folder))
    for query in queries:
        run_to_end(query)
    return reduce(DataFrame.unionByName, [spark.table(t) for t in tables], empty_frame(spark, TOPIC_ROW_SCHEMA))


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with the payload as text (invalid bytes replaced) and a UTF-8 validity flag."""
    return messages.select(
        "message_id",
        "topic",
        "publish_time",
        "received_at",
        message_text("payload").alias("text"),
        is_utf8("payload").alias("valid_utf8"),
    )


def decode_messages(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or new_run_dir(spark, "decode_messages")
    q = (
        decoded(_messages_stream(spark, data_dir))
        .writeStream.format("parquet")
        .option("path", f"{run}/decoded")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.parquet(f"{run}/decoded")


TAP_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("null_payloads", T.LongType()),
    ]
)


def tap_metrics(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Pass all messages through unchanged while counting rows, bytes and null payloads per topic.

    Totals are published as the named metric ``tap`` of the running query;
    per-topic counts are written per micro-batch and summed on read.
    """
    run = run_dir or new_run_dir(spark, "tap_metrics")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, f"{run}/passed", batch_id)
            counts = batch.groupBy("topic").agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("payload_bytes"),
                F.count_if(F.col("payload").isNull()).alias("null_payloads"),
            )
            write_batch(counts, f"{run}/metrics", batch_id)
        finally:
            batch.unpersist()

    q = tap(_messages_stream(spark, data_dir)).writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start()
    run_to_end(q)
    return read_batches(spark, f"{run}/metrics", TAP_SCHEMA).groupBy("topic").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "payload_bytes", "null_payloads")]
    )


VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("minute", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("payload_bytes", T.LongType()),
    ]
)


def topic_minute_volume(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running per-minute rows and payload bytes per topic, updated as the stream arrives.

    Each micro-batch stores what it adds to every minute, however late its
    rows are; the totals are summed on read.
    """
    run = run_dir or new_run_dir(spark, "topic_minute_volume")

    def add(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(epoch_floor("publish_time", 60).alias("minute"), "topic").agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("payload_bytes"),
        )
        write_batch(added, f"{run}/added", batch_id)

    messages = _messages_stream(spark, data_dir).select("publish_time", "topic", "payload")
    run_to_end(messages.writeStream.foreachBatch(add).option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    return read_batches(spark, f"{run}/added", VOLUME_SCHEMA).groupBy("minute", "topic").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "payload_bytes")]
    )


def dedup_messages(spark: SparkSession, data_dir: str, run_dir: str | None = None, horizon_seconds: int = 1800) -> DataFrame:
    """First receipt of every message id with its delivery count, from the message stream."""
    run = run_dir or new_run_dir(spark, "dedup_messages")
    proc = FirstReceiptProcessor(f"{run}/receipts", f"{run}/deliveries", f"{run}/seen", horizon_seconds)
    q = _messages_stream(spark, data_dir).writeStream.foreachBatch(proc).option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start()
    run_to_end(q)
    return proc.result(spark).select(
        "message_id", "topic", "publish_time", "payload", "attributes", "first_received_at", "deliveries"
    )


def grep_files_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Route lines of newly landed text files into one folder per label, as a stream."""
    run = run_dir or new_run_dir(spark, "grep_files_stream")
    lines = _line_stream(spark, data_dir, "text_lines")
    q = (
        route_by_keyword(lines)
        .writeStream.format("parquet")
        .partitionBy("label")
        .option("path", f"{run}/labels")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.parquet(f"{run}/labels").select("label", "file_name", "line_no", "line")


CONTACT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def contacts_file_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Ingest contact files as they land: good rows to the contacts table, the rest quarantined."""
    run = run_dir or new_run_dir(spark, "contacts_file_stream")

    def load(batch: DataFrame, batch_id: int) -> None:
        c = classify_contacts(batch).persist()
        try:
            write_batch(c.where(F.col("reason").isNull()).select(*CONTACT_ROW_SCHEMA.fieldNames()), f"{run}/contacts", batch_id)
            write_batch(c.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames()), f"{run}/quarantine", batch_id)
        finally:
            c.unpersist()

    lines = _line_stream(spark, data_dir, "contact_lines")
    run_to_end(lines.writeStream.foreachBatch(load).option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    register_folder_table(spark, run_table("quarantine", run), QUARANTINE_SCHEMA, f"{run}/quarantine")
    contacts = run_table("contacts", run)
    register_folder_table(spark, contacts, CONTACT_ROW_SCHEMA, f"{run}/contacts")
    return spark.table(contacts)


DEAD_LETTER_SCHEMA = T.StructType(
    [T.StructField("message_id", T.StringType()), T.StructField("received_at", T.TimestampType()), T.StructField("payload", T.BinaryType())]
)
PLAY_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("schema", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("player_level", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("points", T.LongType()),
        T.StructField("at", T.TimestampType()),
    ]
)


def typed_play_events(messages: DataFrame, *more: str) -> DataFrame:
    """Game events with typed columns, the payload, and ``readable``: whether it is exactly one JSON object.

    ``more`` columns of the messages are kept as they are.

    A field of another form than its column takes is null. Numbers count as
    integers only if written as such: 5, but neither 5.0 nor 5e0. An object
    that repeats a name is not readable.
    """
    text = message_text("payload")
    # The parser ignores what follows a value. A text that ends an array early breaks an object, so both forms
    # together take one whole value only.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    within = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    one_object = F.schema_of_variant(alone).startswith("ARRAY<OBJECT<") & (F.size(F.try_variant_get(alone, "$", "array<variant>")) == 1)
    readable = is_utf8("payload") & within.isNotNull() & F.coalesce(one_object, F.lit(False))

    def is_a(path: str, kind: str) -> Column:
        return F.schema_of_variant(F.try_variant_get("event", f"$.{path}", "variant")) == kind

    def string(path: str) -> Column:
        return F.when(is_a(path, "STRING"), F.try_variant_get("event", f"$.{path}", "string"))

    def integer(path: str) -> Column:
        return F.when(is_a(path, "BIGINT"), F.try_variant_get("event", f"$.{path}", "bigint"))

    # Integers of any length keep their digits in the text.
    number = F.get_json_object("text", "$.player.id")
    player = F.when(is_a("player.id", "STRING"), F.try_variant_get("event", "$.player.id", "string")).when(number.rlike(r"\A-?[0-9]+\z"), number)
    events = messages.select("message_id", "received_at", "payload", F.col("attributes.schema").alias("schema"), text.alias("text"), readable.alias("readable"), F.try_parse_json(text).alias("event"), *more)
    return events.select(
        "message_id",
        "received_at",
        "schema",
        string("event_id").alias("event_id"),
        player.alias("player_id"),
        integer("player.level").alias("player_level"),
        string("kind").alias("kind"),
        integer("points").alias("points"),
        parse_utc_millis_text(string("at")).alias("at"),
        "payload",
        "readable",
        *more,
    )


def land_play_events(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land game events in a table with typed columns; payloads that cannot be read go to a table of dead letters."""
    run = run_dir or new_run_dir(spark, "land_play_events")

    def land(batch: DataFrame, batch_id: int) -> None:
        events = typed_play_events(batch).persist()
        try:
            write_batch(events.where("readable").select(*PLAY_EVENT_SCHEMA.fieldNames()), f"{run}/events", batch_id)
            write_batch(events.where("NOT readable").select(*DEAD_LETTER_SCHEMA.fieldNames()), f"{run}/dead-letters", batch_id)
        finally:
            events.unpersist()

    messages = _messages_stream(spark, data_dir).where(F.col("topic") == PLAY_TOPIC)
    run_to_end(messages.writeStream.foreachBatch(land).option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    register_folder_table(spark, run_table("dead_letters", run), DEAD_LETTER_SCHEMA, f"{run}/dead-letters")
    table = run_table("play_events", run)
    register_folder_table(spark, table, PLAY_EVENT_SCHEMA, f"{run}/events")
    return spark.table(table)


def dead_letters(spark: SparkSession, run_dir: str) -> DataFrame:
    """What a land_play_events run could not read."""
    return spark.table(run_table("dead_letters", run_dir))


def rate_sequence(spark: SparkSession, data_dir: str, run_dir: str | None = None, rows_per_second: int = 10_000, poll_seconds: float = 0.2) -> DataFrame:
    """Ticks 0 .. R-1 at ``rows_per_second``, R being the message table's row count.

    The ticks stand in for a feed as large as the message table. The run is
    stopped once every tick below R is committed; a restart on the same
    ``run_dir`` resumes after the last committed tick.
    """
    run = run_dir or new_run_dir(spark, "rate_sequence")
    total = read_messages(spark, data_dir).count()
    ticks = paced_rate_stream(spark, rows_per_second).where(F.col("value") < F.lit(total))
    q = (
        ticks.writeStream.format("parquet")
        .option("path", f"{run}/ticks")
        .option("checkpointLocation", f"{run}/checkpoint")
        .start()
    )
    # The rate source's offset counts whole seconds of ticks.
    run_until_offset(q, lambda end: int(end) * int(rows_per_second) >= total, poll_seconds)
    return spark.read.parquet(f"{run}/ticks").select("value", "timestamp")


STAMP_SCHEMA = T.StructType([T.StructField("value", T.LongType()), T.StructField("line", T.StringType())])


def stamp_sequence(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lines ``<n> <processing time>`` for n in 0 .. B-1 (B bulk-feed rows), appended to a table."""
    run = run_dir or new_run_dir(spark, "stamp_sequence")
    b = read_messages(spark, data_dir).where(F.col("topic") == BULK_TOPIC).count()
    lines = spark.range(0, b).select(
        F.col("id").alias("value"), F.concat_ws(" ", F.col("id").cast("string"), utc_text(F.current_timestamp())).alias("line")
    )
    table = run_table("stamped", run)
    append_table(lines, table, STAMP_SCHEMA, f"{run}/stamped")
    return spark.table(table)


def message_replay(spark: SparkSession, data_dir: str, topic_dir: str | None = None, day: str = "2025-06-04") -> DataFrame:
    """Republish one publish day of messages, once per message id, to a topic folder.

    The day goes to its own ``day=`` folder, which another replay of the day
    replaces. The folder holds envelope rows a message stream can read.
    """
    out = topic_dir or new_run_dir(spark, "message_replay")
    start = F.to_timestamp(F.lit(f"{day}T00:00:00Z"))
    m = read_messages(spark, data_dir).where(
        (F.col("publish_time") >= start) & (F.col("publish_time") < start + F.expr("INTERVAL 1 DAY"))
    )
    once = m.groupBy("message_id").agg(
        F.min_by(F.struct("publish_time", "payload", "attributes"), F.col("received_at")).alias("_m")
    )
    env = once.select("message_id", F.col("_m.publish_time").alias("event_time"), "_m.payload", "_m.attributes")
    publish(env, out, replace_folder=f"day={day}")
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{out}/day={day}")


__all__ = [
    "bulk_append",
    "contacts_file_stream",
    "decode_messages",
    "dedup_messages",
    "grep_files_stream",
    "land_and_count",
    "land_messages",
    "land_messages_by_topic",
    "late_counts_per_window",
    "late_rows",
    "message_replay",
    "rate_sequence",
    "stamp_sequence",
    "tap_metrics",
    "topic_minute_volume",
    "windowed_counts",
    "windowed_counts_dedup",
]
