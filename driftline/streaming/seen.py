"""Append-only store of message ids already received, bounded by a horizon on lookup.

Each micro-batch appends only the ids it saw first (with their arrival
time) and one index row with the batch's earliest and latest arrival. A
lookup reads just the batches whose latest arrival lies within the horizon
of the current batch's earliest arrival, so a batch writes work proportional to itself and
reads work proportional to the horizon, never the whole history. A re-run
of batch N replaces its own folders and ignores batches N and later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.literals import empty_frame, literal_rows
from driftline.storage import hadoop_fs
from driftline.streaming.batches import BATCH_COL, write_batch

IDS_SCHEMA = T.StructType([T.StructField("message_id", T.StringType()), T.StructField("received_at", T.LongType())])
INDEX_SCHEMA = T.StructType([T.StructField("min_received", T.LongType()), T.StructField("max_received", T.LongType())])


class SeenIds:
    def __init__(self, folder: str, horizon_us: int) -> None:
        self.folder = folder.rstrip("/")
        self.horizon_us = int(horizon_us)

    def _batches_within(self, spark: SparkSession, before_batch: int, earliest_us: int | None) -> list[int]:
        fs, path = hadoop_fs(spark, f"{self.folder}/index")
        if not fs.exists(path):
            return []
        index = spark.read.schema(T.StructType([*INDEX_SCHEMA.fields, T.StructField(BATCH_COL, T.LongType())])).parquet(f"{self.folder}/index")
        index = index.where(F.col(BATCH_COL) < F.lit(before_batch))
        if earliest_us is not None:
            index = index.where(F.col("max_received") >= F.lit(earliest_us - self.horizon_us))
        return sorted(r[BATCH_COL] for r in index.select(BATCH_COL).collect())

    def recent(self, spark: SparkSession, before_batch: int, earliest_us: int | None) -> DataFrame:
        """Ids first seen in earlier batches that could have copies among rows arriving from ``earliest_us`` on.

        A copy arrives within the horizon of its first receipt, so only
        batches whose latest arrival is at most one horizon before the
        current batch's earliest arrival can hold its first receipt.
        """
        batches = self._batches_within(spark, before_batch, earliest_us)
        if not batches:
            return empty_frame(spark, IDS_SCHEMA)
        paths = [f"{self.folder}/ids/{BATCH_COL}={b}" for b in batches]
        return spark.read.schema(IDS_SCHEMA).parquet(*paths)

    def add(self, spark: SparkSession, ids: DataFrame, batch_id: int, min_received: int | None, max_received: int | None) -> None:
        """Record the ids first seen in ``batch_id`` (columns message_id, received_at in microseconds)."""
        write_batch(ids.select("message_id", "received_at"), f"{self.folder}/ids", batch_id)
        write_batch(literal_rows(spark, [(min_received, max_received)], INDEX_SCHEMA), f"{self.folder}/index", batch_id)
