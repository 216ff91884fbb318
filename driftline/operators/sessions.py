"""Gap-based sessions per key that stay parallel when one key holds most rows.

A session starts at a key's first row and wherever the gap to the previous
row is at least ``gap``. Rows are split into (key, time bucket) slices so a
hot key spreads over many tasks. Row-level data is shuffled twice: once to
summarise each slice, once to attach to each row the last time of the key's
earlier slices; the window and the per-session counts reuse that second
partitioning. Stitching sessions across slices then runs on small per-slice
tables only. The per-slice table is checkpointed to the session's checkpoint
folder, so this call runs the row-level work before returning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key_col: str, time_col: str, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: key, session_start, session_end (last row + gap), n rows."""
    gap_us = int(gap_seconds) * 1_000_000
    b_us = int(bucket_seconds) * 1_000_000
    # Rows with the same key and time always share a session: collapse them
    # first (combined on the map side), so mass copies cost one row each.
    t = df.select(F.col(key_col).alias("key"), F.unix_micros(time_col).alias("_t"))
    t = t.groupBy("key", "_t").agg(F.count(F.lit(1)).alias("_w"))
    t = t.withColumn("_b", F.floor(F.col("_t") / F.lit(b_us))).persist(StorageLevel.MEMORY_AND_DISK)

    # One summary row per slice: the last time of the key's earlier slices.
    by_key = Window.partitionBy("key").orderBy("_b")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    slices = t.groupBy("key", "_b").agg(F.max("_t").alias("_bmax"))
    slices = slices.select("key", "_b", F.max("_bmax").over(earlier).alias("_prev_bmax"))

    # Inside a slice: a row starts a session when the latest strictly earlier
    # time (in the slice, else in earlier slices) is at least a gap before it.
    # Range frames make rows with equal times behave alike.
    in_slice = Window.partitionBy("key", "_b").orderBy("_t")
    rows = t.join(slices, ["key", "_b"])
    prev = F.coalesce(F.max("_t").over(in_slice.rangeBetween(Window.unboundedPreceding, -1)), F.col("_prev_bmax"))
    rows = rows.withColumn("_start", F.when(prev.isNull() | (F.col("_t") - prev >= F.lit(gap_us)), F.col("_t")))
    rows = rows.withColumn("_sess", F.max("_start").over(in_slice.rangeBetween(Window.unboundedPreceding, 0)))
    parts = rows.groupBy("key", "_b", "_sess").agg(F.sum("_w").alias("n"), F.max("_t").alias("_last"))
    # ``parts`` (one row per session piece per slice) feeds two branches below;
    # a reliable checkpoint runs the row-level work once and cuts the lineage.
    parts = parts.checkpoint(eager=True)
    t.unpersist()

    # Rows before a slice's first start continue the latest session of the
    # key's earlier slices.
    carry = parts.groupBy("key", "_b").agg(F.max("_sess").alias("_bsess"))
    carry = carry.select("key", "_b", F.max("_bsess").over(earlier).alias("_carry"))
    parts = parts.join(carry, ["key", "_b"]).withColumn("_session", F.coalesce("_sess", "_carry"))
    out = parts.groupBy("key", "_session").agg(F.sum("n").alias("n"), F.max("_last").alias("_last")).select(
        "key",
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"),
        F.col("n").cast("bigint").alias("n"),
    )
    return out
