"""Event-time window counts over a message stream with an arrival-minute watermark.

Rows arrive in ``received_at`` order. The watermark a row is judged by is
the largest event time (``publish_time``) of rows received in earlier
minutes (``received_at`` truncated to the minute), minus ``delay``. A row is
late, and dropped from the counts, when its window ends at or before that
watermark. A window is emitted once, when no later row can still count for
it, and the end of a finite input emits every open window.

Spark's built-in watermark advances only between micro-batches and lags a
batch for late-row filtering, so its results depend on how the input is
cut into batches. This processor applies the rule above exactly, whatever
the batching, using ``foreachBatch`` and three pieces of small state kept per
batch id (see ``driftline.streaming.batches``):

* the watermark: last arrival minute, max event time before it and at it;
* open windows: partial counts per (window, key) not yet emitted, bounded by
  the watermark horizon;
* seen ids (with dedup only): ids first seen per batch, appended, and read
  back only for the batches within ``dedup_horizon`` (``streaming.seen``).

All row-level work (join to the watermark, filters, counts, anti-join) runs
as distributed DataFrame operations; the driver only handles the watermark
state, one row per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.literals import empty_frame, literal_rows
from driftline.operators.windows import format_window_row
from driftline.streaming.batches import batch_exists, latest_batch_before, read_batch, read_batches, remove_batch, write_batch
from driftline.streaming.seen import SeenIds

MICROS = 1_000_000
# Where the windows still open at the end of the input are kept, beside the batches' windows.
END = "end"

WM_SCHEMA = T.StructType(
    [
        T.StructField("last_minute", T.LongType()),
        T.StructField("before_max", T.LongType()),
        T.StructField("at_max", T.LongType()),
        T.StructField("max_received", T.LongType()),
    ]
)
MINUTE_SCHEMA = T.StructType(
    [
        T.StructField("_min", T.LongType()),
        T.StructField("_mt", T.LongType()),
        T.StructField("_mr", T.LongType()),
        T.StructField("_in", T.BooleanType()),
    ]
)
OPEN_SCHEMA = T.StructType(
    [T.StructField("window_start", T.LongType()), T.StructField("key", T.StringType()), T.StructField("n", T.LongType())]
)
LATE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("watermark", T.TimestampType()),
    ]
)
WINDOW_OUT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("processing_timestamp", T.StringType()),
        T.StructField("start_window_timestamp", T.StringType()),
        T.StructField("end_window_timestamp", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)
CLOSED_SCHEMA = T.StructType([*WINDOW_OUT_SCHEMA.fields[:4], T.StructField("closed_at", T.TimestampType())])
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("duplicates", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("emitted", T.LongType()),
    ]
)
# Per batch: the watermark after it and what the run has counted so far, in one small row.
BATCH_STATE_SCHEMA = T.StructType([*WM_SCHEMA.fields, *METRICS_SCHEMA.fields])


def observed_or_zero(obs: Observation) -> dict:
    """Metrics of an observation; empty when Spark skipped its plan as provably empty.

    Adaptive execution can replace a subtree that produced no rows by an empty
    relation, and then the metrics node never runs: its counts are zero.
    """
    try:
        return obs.get or {}
    except Exception:
        return {}


@dataclass
class Watermark:
    """Arrival-minute watermark state, all in epoch microseconds."""

    last_minute: int | None = None
    before_max: int | None = None
    at_max: int | None = None
    max_received: int | None = None
    counted: tuple[int, ...] = (0, 0, 0, 0)


class WindowCountProcessor:
    """``foreachBatch`` function counting keyed rows per window with exact late-row rules.

    Input rows need ``key``, ``message_id``, ``publish_time`` and
    ``received_at``. Outputs (folder tables partitioned by batch id):
    ``out_dir`` window rows, ``late_dir`` late rows (optional), and under
    ``state_dir``: ``watermark`` (one row per batch: the watermark state and
    the batch's counts of rows, duplicates, late rows and emitted windows),
    ``open`` (windows not yet emitted) and ``seen`` (dedup ids, with dedup).

    With ``heartbeat_key``, rows under that key only advance the watermark
    (so windows close on a quiet stream); they are never counted, reported
    late or emitted.
    """

    schema = WINDOW_OUT_SCHEMA

    def __init__(
        self,
        out_dir: str,
        state_dir: str,
        late_dir: str | None = None,
        window_seconds: int = 300,
        delay_seconds: int = 120,
        dedup_horizon_seconds: int | None = None,
        heartbeat_key: str | None = None,
    ) -> None:
        self.heartbeat_key = heartbeat_key
        self.out_dir = out_dir
        self.state_dir = state_dir
        self.late_dir = late_dir
        self.size_us = int(window_seconds) * MICROS
        self.delay_us = int(delay_seconds) * MICROS
        self._written: list[int] = []
        self.horizon_us = None if dedup_horizon_seconds is None else int(dedup_horizon_seconds) * MICROS

    # -- state -------------------------------------------------------------
    def _folder(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _load_watermark(self, spark: SparkSession, batch_id: int) -> tuple[Watermark, int | None]:
        prev = latest_batch_before(spark, self._folder("watermark"), batch_id)
        if prev is None:
            return Watermark(), None
        rows = read_batch(spark, self._folder("watermark"), prev, BATCH_STATE_SCHEMA).collect()
        if not rows:
            return Watermark(), prev
        r = rows[0]
        return Watermark(*r[: len(WM_SCHEMA)], tuple(r[len(WM_SCHEMA) :])), prev

    def _load(self, spark: SparkSession, name: str, prev: int | None, schema: T.StructType) -> DataFrame:
        if prev is None:
            return empty_frame(spark, schema)
        return read_batch(spark, self._folder(name), prev, schema)

    # -- one micro-batch ---------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state, prev = self._load_watermark(spark, batch_id)
        if batch_exists(spark, self.out_dir, END):
            # An earlier run took its last windows for finished, but more rows have come.
            write_batch(empty_frame(spark, self.schema), self.out_dir, END)
        rows = batch.select(
            "message_id",
            "key",
            F.unix_micros("publish_time").alias("_t"),
            F.unix_micros("received_at").alias("_r"),
        ).withColumn("_min", F.col("_r") - F.pmod("_r", F.lit(60 * MICROS)))
        # A micro-batch reaches foreachBatch as an already-planned RDD: every
        # action would re-run the scan and decoding. Keep the four projected
        # columns once (spilling to disk when large).
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        kept = None
        duplicates = 0
        try:
            if self.horizon_us is not None:
                kept, duplicates = self._dedup(spark, rows, batch_id)
            self._process(spark, kept if kept is not None else rows, batch_id, state, prev, duplicates)
        finally:
            if kept is not None:
                kept.unpersist()
            rows.unpersist()

    def _process(self, spark, rows, batch_id, state, prev, duplicates) -> None:
        minutes = self._minutes(spark, rows, state).persist()
        try:
            last = minutes.agg(F.max(F.struct("_min", "_before", "_mt")).alias("at"), F.max("_mr").alias("received")).first()
            new_state = Watermark(*last["at"], last["received"], state.counted) if last["at"] else state
            marks = minutes.where("_in").select("_min", (F.col("_before") - F.lit(self.delay_us)).alias("_wm"))
            self._judge(spark, rows, minutes, marks, batch_id, prev, new_state, duplicates)
        finally:
            minutes.unpersist()

    def _minutes(self, spark: SparkSession, rows: DataFrame, state: Watermark) -> DataFrame:
        """One row per arrival minute, with the largest event time in it and before it.

        The table is bounded by the batch's time span, not its rows, so the
        running maximum over it is cheap. The last minute of earlier batches
        takes part, marked as not being in this batch.
        """
        m = rows.groupBy("_min").agg(F.max("_t").alias("_mt"), F.max("_r").alias("_mr")).withColumn("_in", F.lit(True))
        if state.last_minute is not None:
            carried = literal_rows(spark, [(state.last_minute, state.at_max, state.max_received, False)], MINUTE_SCHEMA)
            m = m.unionByName(carried).groupBy("_min").agg(*[F.max(c).alias(c) for c in ("_mt", "_mr", "_in")])
        before = F.max("_mt").over(Window.orderBy("_min").rowsBetween(Window.unboundedPreceding, -1))
        if state.before_max is not None:
            before = F.greatest(before, F.lit(state.before_max))
        return m.withColumn("_before", before)

    def _judge(self, spark, rows, minutes, marks_df, batch_id, prev, new_state, duplicates) -> None:
        judged = (
            rows.join(marks_df, "_min", "left")
            .withColumn("_ws", F.col("_t") - F.pmod("_t", F.lit(self.size_us)))
            .withColumn("_late", F.col("_wm").isNotNull() & (F.col("_ws") + F.lit(self.size_us) <= F.col("_wm")))
        )
        if self.heartbeat_key is not None:
            judged = judged.where(F.col("key") != F.lit(self.heartbeat_key))
        seen = Observation(f"window_input_{batch_id}")
        judged = judged.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if("_late").alias("late"))
        if self.late_dir is not None:
            judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.late_dir is not None:
                late = judged.where("_late").select(
                    "message_id",
                    F.timestamp_micros("_r").alias("received_at"),
                    "key",
                    F.timestamp_micros("_ws").alias("window_start"),
                    F.timestamp_micros("_wm").alias("watermark"),
                )
                write_batch(late, self.late_dir, batch_id)
            # Kept rows and the carried open windows go through one aggregation
            # (combined on the map side), so the batch shuffles once.
            kept_rows = judged.where(~F.col("_late")).select(
                F.col("_ws").alias("window_start"), "key", F.lit(1).cast("bigint").alias("n")
            )
            totals = (
                self._load(spark, "open", prev, OPEN_SCHEMA)
                .unionByName(kept_rows)
                .groupBy("window_start", "key")
                .agg(F.sum("n").cast("bigint").alias("n"))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            try:
                emit_before = None if new_state.before_max is None else new_state.before_max - self.delay_us
                if emit_before is None:
                    done = F.lit(False)
                else:
                    done = F.col("window_start") + F.lit(self.size_us) <= F.lit(emit_before)
                emitted_obs = Observation(f"window_emitted_{batch_id}")
                emitted = self._format(totals.where(done), minutes).observe(emitted_obs, F.count(F.lit(1)).alias("n"))
                write_batch(emitted, self.out_dir, batch_id)
                write_batch(totals.where(~done), self._folder("open"), batch_id)
            finally:
                totals.unpersist()
        finally:
            if self.late_dir is not None:
                judged.unpersist()
        counts = observed_or_zero(seen)
        n_emitted = observed_or_zero(emitted_obs).get("n", 0)
        counted = (counts.get("rows", 0) + duplicates, duplicates, counts.get("late", 0), n_emitted)
        so_far = [a + b for a, b in zip(new_state.counted, counted)]
        row = (new_state.last_minute, new_state.before_max, new_state.at_max, new_state.max_received, *so_far)
        write_batch(literal_rows(spark, [row], BATCH_STATE_SCHEMA), self._folder("watermark"), batch_id)
        self._expire(spark, batch_id)

    def _expire(self, spark: SparkSession, batch_id: int) -> None:
        """Drop the state that this run wrote before the previous batch: a re-run needs that one, and nothing older."""
        self._written.append(batch_id)
        while self._written[0] < batch_id - 1:
            old = self._written.pop(0)
            for name in ("open", "watermark"):
                remove_batch(spark, self._folder(name), old)

    def _dedup(self, spark: SparkSession, rows: DataFrame, batch_id: int):
        """Keep each message_id's first receipt; drop ids already seen within the horizon."""
        first = rows.groupBy("message_id").agg(
            F.min_by(F.struct("key", "_t", "_r", "_min"), F.col("_r")).alias("_f"),
        )
        stats = rows.agg(F.count(F.lit(1)).alias("n"), F.min("_r").alias("lo"), F.max("_r").alias("hi")).collect()[0]
        seen = self._seen().recent(spark, batch_id, stats["lo"])
        kept = (
            first.join(seen, "message_id", "left_anti")
            .select("message_id", "_f.key", "_f._t", "_f._r", "_f._min")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        n_kept = kept.count()
        self._seen().add(spark, kept.select("message_id", F.col("_r").alias("received_at")), batch_id, stats["lo"], stats["hi"])
        return kept, stats["n"] - n_kept

    def _seen(self) -> SeenIds:
        return SeenIds(self._folder("seen"), self.horizon_us)

    def _typed(self, totals: DataFrame, *more: Column) -> DataFrame:
        return totals.select(
            F.timestamp_micros("window_start").alias("window_start"),
            F.timestamp_micros(F.col("window_start") + F.lit(self.size_us)).alias("window_end"),
            "key",
            "n",
            *more,
        )

    def _format(self, totals: DataFrame, minutes: DataFrame | None = None) -> DataFrame:
        """Rows as they go out; ``minutes`` are the arrival minutes of the batch that emits them."""
        return format_window_row(self._typed(totals)).select(*self.schema.fieldNames())

    # -- end of a finite input --------------------------------------------
    def flush(self, spark: SparkSession) -> None:
        """Emit every open window after the last batch (end of a finite replay).

        The windows stay open in the state, and the next batch takes them back,
        so a restart with more input continues their counts.
        """
        last = latest_batch_before(spark, self._folder("open"), 1 << 62)
        if last is None:
            return
        open_windows = read_batch(spark, self._folder("open"), last, OPEN_SCHEMA)
        write_batch(self._format(open_windows), self.out_dir, END)

    # -- reading results ---------------------------------------------------
    def windows(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.out_dir, self.schema).select(*self.schema.fieldNames())

    def late_rows(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.late_dir, LATE_SCHEMA).select(*LATE_SCHEMA.fieldNames())

    def metrics(self, spark: SparkSession) -> DataFrame:
        """What the run has counted in all its batches."""
        return literal_rows(spark, [self._load_watermark(spark, 1 << 62)[0].counted], METRICS_SCHEMA)


class ClosedWindowProcessor(WindowCountProcessor):
    """Emits only windows that a received row has closed, with the arrival minute of the first such row.

    A row closes every window that ends at least ``delay`` before its event
    time. Neither silence nor the end of the input closes a window, so those
    that no row has closed give no rows and stay open for the next run.
    """

    schema = CLOSED_SCHEMA

    def _format(self, totals: DataFrame, minutes: DataFrame | None = None) -> DataFrame:
        """Look up when each window closed, among the batch's minutes and the last one before it.

        Going back from the latest event time, the earliest minute passed so
        far is the first that closes a window. Both sides of this hold a row
        per minute or window of the batch's time span, whatever its rows.
        """
        reached = minutes.select(F.greatest("_before", "_mt").alias("at"), F.col("_min").alias("minute"), F.lit(None).cast("long").alias("window_start"))
        closing = F.col("window_start") + F.lit(self.size_us + self.delay_us)
        windows = totals.select("window_start").distinct().select(closing.alias("at"), F.lit(None).cast("long").alias("minute"), "window_start")
        # Of equal times the minute comes first: it closes the window.
        back = Window.orderBy(F.desc("at"), F.col("minute").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
        closed = reached.unionByName(windows).withColumn("closed", F.min("minute").over(back)).where(F.col("window_start").isNotNull())
        rows = totals.join(closed.select("window_start", "closed"), "window_start")
        return self._typed(rows, F.timestamp_micros("closed").alias("closed_at"))

    def flush(self, spark: SparkSession) -> None:
        """Emit the windows that the last arrival minute closed.

        More rows of that minute may come after a restart; the next batch
        then takes these windows back and counts on.
        """
        last = latest_batch_before(spark, self._folder("open"), 1 << 62)
        state = self._load_watermark(spark, 1 << 62)[0]
        if last is None or state.at_max is None:
            return
        totals = read_batch(spark, self._folder("open"), last, OPEN_SCHEMA)
        closed = totals.where(F.col("window_start") + F.lit(self.size_us + self.delay_us) <= F.lit(state.at_max))
        write_batch(self._typed(closed, F.timestamp_micros(F.lit(state.last_minute)).alias("closed_at")), self.out_dir, END)
