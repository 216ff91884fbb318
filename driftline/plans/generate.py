"""Synthetic message generation, publishing, and validation against field specs.

Field specs come from the ``event_templates`` table: a small configuration
table read once on the driver to build column expressions. Generated rows
are computed on the executors from sequence numbers, so output grows with
the requested count and never passes through the driver.
"""

from __future__ import annotations

import time
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.literals import literal_rows
from driftline.functions.text import first_field_key, message_text
from driftline.functions.times import parse_utc_millis_text
from driftline.operators.generate import KNOWN_KINDS, FieldSpec, generate_json, spec_rows, uniform
from driftline.sinks.tables import save_side_table
from driftline.sources.messages import ENVELOPE_SCHEMA, KEYED_TOPIC, PLAY_TOPIC, read_message_stream, read_messages
from driftline.sources.tables import read_table
from driftline.storage import new_run_dir
from driftline.sinks.topics import publish, publish_stream
from driftline.streaming.batches import run_until_offset, write_batch

DEFAULT_SEED = 20250602

# Names the keyed test publisher draws from, uniformly.
KEYED_NAMES = ("amber-00", "cedar-12", "kelp-07", "mésange-04", "fjord-02", "garnet-39")


def templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_templates")


def template_fields(spark: SparkSession, data_dir: str, template_id: int) -> list[FieldSpec]:
    """The field specs of one template, in table order."""
    rows = spec_rows(templates(spark, data_dir).where(F.col("template_id") == template_id)).collect()
    return [FieldSpec.from_row(r) for r in rows]


def template_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first problem of each field spec row: unknown_kind, missing_param, bad_range, duplicate_path."""
    t = templates(spark, data_dir)
    kind = F.col("kind")
    has_choices = F.col("choices").isNotNull() & (F.size("choices") > 0)
    missing = (
        ((kind == "constant") & F.col("constant").isNull())
        | ((kind == "sequence") & F.col("int_lo").isNull())
        | (kind.isin("int_range", "array") & (F.col("int_lo").isNull() | F.col("int_hi").isNull()))
        | ((kind == "array") & ~has_choices)
        | ((kind == "decimal_range") & (F.col("dec_lo").isNull() | F.col("dec_hi").isNull()))
        | ((kind == "choice") & ~has_choices)
        | ((kind == "timestamp_range") & (F.col("ts_lo").isNull() | F.col("ts_hi").isNull()))
    )
    bad_range = (
        (kind.isin("int_range", "array") & (F.col("int_lo") > F.col("int_hi")))
        | ((kind == "decimal_range") & (F.col("dec_lo") > F.col("dec_hi")))
        | ((kind == "timestamp_range") & (F.col("ts_lo") >= F.col("ts_hi")))
    )
    dup = F.count(F.lit(1)).over(Window.partitionBy("template_id", "field_path")) > 1
    problem = (
        F.when(~kind.isin(*KNOWN_KINDS), F.lit("unknown_kind"))
        .when(missing, F.lit("missing_param"))
        .when(bad_range, F.lit("bad_range"))
        .when(dup, F.lit("duplicate_path"))
    )
    return t.select("template_id", "field_path", "kind", problem.alias("problem"))


def generate_bounded_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, template_id: int = 1, count: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``count`` JSON events from a template into a folder, one document per line, repeatably."""
    out = out_dir or new_run_dir(spark, "generate_bounded_json")
    rows = generate_json(spark.range(0, count).withColumnRenamed("id", "seq"), template_fields(spark, data_dir, template_id), seed)
    rows.select(F.col("payload").alias("value")).write.mode("errorifexists").text(f"{out}/events")
    return rows.select("seq", "payload")


TOPIC_SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("seq", T.LongType())])


def generate_stream(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    template_id: int = 2,
    ticks: int = 1_000_000,
    seed: int = DEFAULT_SEED,
    ticks_per_batch: int = 500_000,
) -> DataFrame:
    """Fake JSON game events, one per tick of a sequence stream, published to a topic folder.

    Ticks come from the ``rate-micro-batch`` source (fixed ticks per batch),
    so a restart resumes at the next tick and the same seed gives the same
    rows. Messages carry an empty attribute map.
    """
    run = run_dir or new_run_dir(spark, "generate_stream")
    fields = template_fields(spark, data_dir, template_id)
    tick_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(ticks_per_batch)).load()
        .where(F.col("value") < F.lit(ticks))
        .select(F.col("value").alias("seq"), F.col("timestamp").alias("event_time"))
    )
    q = publish_stream(_generated(tick_stream, fields, template_id, seed), f"{run}/topic", f"{run}/checkpoint", extra=("seq",))
    run_until_offset(q, lambda end: int(end["offset"]) >= ticks)
    back = spark.read.schema(TOPIC_SCHEMA).parquet(f"{run}/topic")
    return back.select("seq", "message_id", F.decode("payload", "UTF-8").alias("payload"), "attributes")


def _generated(ticks: DataFrame, fields: list[FieldSpec], template_id: int, seed: int) -> DataFrame:
    message_id = F.concat(F.lit(f"gen-{template_id}-{seed}-"), F.col("seq").cast("string"))
    return generate_json(ticks, fields, seed).withColumn("message_id", message_id)


LOAD_SCHEMA = T.StructType(
    [T.StructField("second", T.IntegerType()), *[T.StructField(c, T.LongType()) for c in ("due", "published", "backlog")]]
)


def timed_load_test(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    rate: int = 50_000,
    seconds: int = 20,
    template_id: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish ``rate`` fake game events per second for ``seconds``, and report per second whether publishing kept up.

    Message n falls due n / rate seconds after the start. Each write takes
    all messages that are due by then and not yet published, so the topic
    always holds an unbroken run of numbers. No write begins after the time
    limit; one that is under way finishes and counts in the last second.
    """
    run = run_dir or new_run_dir(spark, "timed_load_test")
    fields = template_fields(spark, data_dir, template_id)
    published, per_second = 0, [0] * seconds
    start_us, start = time.time_ns() // 1000, time.monotonic()
    while (elapsed := time.monotonic() - start) < seconds:
        due = int(elapsed * rate)
        if due == published:
            time.sleep(1 / rate)
            continue
        event_time = F.timestamp_micros(F.lit(start_us) + F.floor(F.col("id") * 1_000_000 / rate))
        ticks = spark.range(published, due).select(F.col("id").alias("seq"), event_time.alias("event_time"))
        publish(_generated(ticks, fields, template_id, seed), f"{run}/topic", extra=("seq",))
        per_second[min(int(time.monotonic() - start), seconds - 1)] += due - published
        published = due
    totals = accumulate(per_second)
    rows = [(k, rate, n, rate * (k + 1) - total) for k, (n, total) in enumerate(zip(per_second, totals))]
    return literal_rows(spark, rows, LOAD_SCHEMA)


def keyed_test_messages(spark: SparkSession, data_dir: str, n: int, seed: int, names=KEYED_NAMES) -> DataFrame:
    """Rows n = 1..N with payload ``<name>, <n>``, names drawn uniformly by a seeded hash.

    Message ids are longer than every id already in the message table, so
    they cannot collide with any of them, whatever the topic.
    """
    longest = read_messages(spark, data_dir).agg(F.coalesce(F.max(F.length("message_id")), F.lit(0))).scalar()
    seq = spark.range(1, n + 1).withColumnRenamed("id", "n")
    pick = (F.floor(uniform(seed, F.col("n"), "name") * len(names)) + 1).cast("int")
    return seq.select(
        "n",
        F.concat(F.lit("p"), F.lpad(F.col("n").cast("string"), F.greatest(longest, F.lit(20)), "0")).alias("message_id"),
        F.concat_ws(", ", F.element_at(F.array(*[F.lit(x) for x in names]), pick), F.col("n").cast("string")).alias("payload"),
        F.create_map().cast("map<string,string>").alias("attributes"),
    )


def publish_keyed_messages(
    spark: SparkSession, data_dir: str, topic_dir: str | None = None, n: int = 1_000_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Publish N keyed test messages to a topic folder; returns the published rows read back."""
    out = topic_dir or new_run_dir(spark, "publish_keyed_messages")
    rows = keyed_test_messages(spark, data_dir, n, seed)
    publish(rows.withColumn("event_time", F.current_timestamp()), f"{out}/topic", extra=("n",))
    back = spark.read.schema(T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("n", T.LongType())])).parquet(f"{out}/topic")
    return back.select("n", "message_id", F.decode("payload", "UTF-8").alias("payload"), "attributes")


ROUNDTRIP_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def generator_roundtrip(spark: SparkSession, data_dir: str, run_dir: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Publish generated keyed messages, read them back as a stream, count 5-minute windows.

    As many messages as the keyed topic holds are generated, with event
    times spread evenly over its publish-time span, so the round trip
    exercises a feed of the same size and period. The stream keeps window
    totals in Spark state and stores each batch's updates; the result is the
    latest total per window and key.
    """
    run = run_dir or new_run_dir(spark, "generator_roundtrip")
    keyed = read_messages(spark, data_dir).where(F.col("topic") == KEYED_TOPIC)
    span = keyed.agg(
        F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("publish_time")).alias("lo"), F.max(F.unix_micros("publish_time")).alias("hi")
    ).collect()[0]
    n = int(span["n"])
    lo_us = int(span["lo"] or 0)
    step_us = 0 if n <= 1 else (int(span["hi"]) - lo_us) // (n - 1)
    msgs = keyed_test_messages(spark, data_dir, n, seed).withColumn(
        "event_time", F.timestamp_micros(F.lit(lo_us) + (F.col("n") - 1) * F.lit(step_us))
    )
    publish(msgs, f"{run}/topic")
    stream = read_message_stream(spark, f"{run}/topic", schema=ENVELOPE_SCHEMA)
    counts = (
        stream.withColumn("key", first_field_key(message_text("payload")))
        .withWatermark("event_time", "2 minutes")
        .groupBy(F.window("event_time", "5 minutes").alias("w"), "key")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key", "n")
    )
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, f"{run}/updates", bid))
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    updates = spark.read.schema(ROUNDTRIP_SCHEMA).parquet(f"{run}/updates")
    latest = updates.groupBy("window_start", "window_end", "key").agg(F.max_by("n", "batch_id").alias("n"))
    return latest


_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
EVENT_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("invalid_fields", T.ArrayType(T.StringType())),
        T.StructField("reason", T.StringType()),
    ]
)


def _fits(event: Column, schema_name: Column, f: FieldSpec) -> Column:
    """Whether an event's value at the path of ``f`` is absent, null or as ``f`` describes it."""
    path = "$." + f.field_path
    kind = F.schema_of_variant(F.variant_get(event, path, "variant"))
    text = F.try_variant_get(event, path, "string")
    if f.field_path == "schema":
        # Events may name their schema in the message attributes instead.
        text = F.when(kind.isNull(), schema_name).otherwise(text)
        kind = F.when(kind.isNull() & schema_name.isNotNull(), F.lit("STRING")).otherwise(kind)
    is_text, number = kind == "STRING", F.try_variant_get(event, path, "decimal(38,10)")
    whole = kind.isin(*_INT_TYPES) | kind.rlike(r"\ADECIMAL\([0-9]+,0\)\z")
    if f.kind == "constant":
        ok = is_text & (text == F.lit(f.constant))
    elif f.kind == "uuid":
        ok = is_text & F.replace(text, F.lit("-"), F.lit("")).rlike(r"\A[0-9A-Fa-f]{32}\z")
    elif f.kind == "sequence":
        ok = whole & (number >= F.lit(f.int_lo))
    elif f.kind == "int_range":
        # Identifiers such as pl-00042 carry their number at the end.
        value = F.when(is_text, F.regexp_extract(text, r"([0-9]+)\z", 1).try_cast("decimal(38,0)")).when(whole, number)
        ok = value.between(F.lit(f.int_lo), F.lit(f.int_hi))
    elif f.kind == "decimal_range":
        value = F.try_variant_get(event, path, "double")
        ok = (whole | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")) & (value >= F.lit(f.dec_lo)) & (value < F.lit(f.dec_hi))
    elif f.kind == "choice":
        ok = is_text & text.isin(*(f.choices or []))
    elif f.kind == "boolean":
        ok = kind == "BOOLEAN"
    elif f.kind == "timestamp_range":
        at = F.unix_micros(parse_utc_millis_text(text))
        ok = is_text & (at >= F.lit(f.ts_lo)) & (at < F.lit(f.ts_hi))
    elif f.kind == "struct":
        ok = kind.startswith("OBJECT")
    elif f.kind == "array":
        items = F.try_variant_get(event, path, "array<string>")
        ok = kind.startswith("ARRAY") & F.size(items).between(F.lit(f.int_lo), F.lit(f.int_hi)) & F.forall(items, lambda x: x.isin(*(f.choices or [])))
    else:
        ok = F.lit(True)
    return kind.isNull() | (kind == "VOID") | F.coalesce(ok, F.lit(False))


def play_event_validation(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Check each game event against the template that its ``template`` attribute names.

    One row per event, with the paths of all fields that fit no row of the
    template, and a reason: bad_json, no_template, invalid_field, or null for
    a valid event. The run's quarantine table holds the events with a reason.
    """
    by_path: dict[tuple[int, str], list[FieldSpec]] = {}
    for r in spec_rows(templates(spark, data_dir)).collect():
        by_path.setdefault((int(r["template_id"]), r["field_path"]), []).append(FieldSpec.from_row(r))
    m = read_messages(spark, data_dir).where(F.col("topic") == PLAY_TOPIC)
    events = m.select(
        "message_id",
        "received_at",
        "payload",
        F.when(F.col("attributes.template").rlike(r"\A[0-9]+\z"), F.col("attributes.template").try_cast("bigint")).alias("template_id"),
        F.col("attributes.schema").alias("schema_name"),
        F.try_parse_json(message_text("payload")).alias("event"),
    )
    misfits = F.lit(None).cast("array<string>")
    for template in sorted({t for t, _ in by_path}):
        found = []
        for path in sorted(p for t, p in by_path if t == template):
            fits = [_fits(F.col("event"), F.col("schema_name"), f) for f in by_path[template, path]]
            found.append(F.when(~reduce(Column.__or__, fits), F.lit(path)))
        misfits = F.when(F.col("template_id") == template, F.array_compact(F.array(*found))).otherwise(misfits)
    is_object = F.coalesce(F.schema_of_variant("event").startswith("OBJECT"), F.lit(False))
    checked = events.withColumn("misfits", F.when(is_object, misfits)).select(
        "message_id",
        "received_at",
        "payload",
        F.coalesce("misfits", F.array().cast("array<string>")).alias("invalid_fields"),
        F.when(~is_object, "bad_json").when(F.col("misfits").isNull(), "no_template").when(F.size("misfits") > 0, "invalid_field").alias("reason"),
    )
    run = run_dir or new_run_dir(spark, "play_event_validation")
    # Stored once, so that neither output repeats the checks.
    checked.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))).write.mode("overwrite").parquet(f"{run}/checked")
    checked = spark.read.schema(EVENT_CHECK_SCHEMA).parquet(f"{run}/checked")
    save_side_table(checked.where(F.col("reason").isNotNull()), "quarantine", run, EVENT_CHECK_SCHEMA)
    return checked.select("message_id", "received_at", "invalid_fields", "reason")


# Reference SQL (DuckDB dialect) over a view of event_templates, used to check template_check.
TEMPLATE_CHECK_SQL = """
SELECT template_id, field_path, kind,
  CASE WHEN kind NOT IN ('constant', 'uuid', 'sequence', 'int_range', 'decimal_range', 'choice', 'boolean', 'timestamp_range', 'struct', 'array') THEN 'unknown_kind'
       WHEN (kind = 'constant' AND constant IS NULL) OR (kind = 'sequence' AND int_lo IS NULL)
         OR (kind IN ('int_range', 'array') AND (int_lo IS NULL OR int_hi IS NULL))
         OR (kind IN ('array', 'choice') AND (choices IS NULL OR len(choices) = 0))
         OR (kind = 'decimal_range' AND (dec_lo IS NULL OR dec_hi IS NULL))
         OR (kind = 'timestamp_range' AND (ts_lo IS NULL OR ts_hi IS NULL)) THEN 'missing_param'
       WHEN (kind IN ('int_range', 'array') AND int_lo > int_hi) OR (kind = 'decimal_range' AND dec_lo > dec_hi)
         OR (kind = 'timestamp_range' AND ts_lo >= ts_hi) THEN 'bad_range'
       WHEN count(*) OVER (PARTITION BY template_id, field_path) > 1 THEN 'duplicate_path'
  END AS problem
FROM event_templates
"""
