"""First receipts of each message: stream dedup with state bounded by a horizon.

Each micro-batch keeps the earliest receipt of every message id it holds,
drops ids already seen within ``horizon`` of ``received_at``, appends the
new first receipts as they arrive, and logs delivery counts per id. Seen ids
are kept append-only per batch (``driftline.streaming.seen``); a lookup reads
only the batches within the horizon.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.sources.messages import MESSAGE_SCHEMA
from driftline.streaming.batches import read_batch, read_batches, write_batch
from driftline.streaming.seen import SeenIds

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("first_received_at", T.TimestampType()),
    ]
)
DELIVERY_SCHEMA = T.StructType([T.StructField("message_id", T.StringType()), T.StructField("deliveries", T.LongType())])


class FirstReceiptProcessor:
    """``foreachBatch`` function that appends first receipts and logs deliveries."""

    def __init__(self, receipts_dir: str, deliveries_dir: str, state_dir: str, horizon_seconds: int = 1800) -> None:
        self.receipts_dir = receipts_dir
        self.deliveries_dir = deliveries_dir
        self.seen = SeenIds(state_dir, int(horizon_seconds) * 1_000_000)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        per_id = batch.groupBy("message_id").agg(
            F.min_by(F.struct("topic", "publish_time", "payload", "attributes"), F.col("received_at")).alias("_m"),
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("deliveries"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            span = per_id.agg(
                F.min(F.unix_micros("first_received_at")).alias("lo"), F.max(F.unix_micros("first_received_at")).alias("hi")
            ).collect()[0]
            seen = self.seen.recent(spark, batch_id, span["lo"])
            fresh = per_id.join(seen, "message_id", "left_anti").select(
                "message_id", "_m.topic", "_m.publish_time", "_m.payload", "_m.attributes", "first_received_at"
            )
            write_batch(fresh, self.receipts_dir, batch_id)
            write_batch(per_id.select("message_id", "deliveries"), self.deliveries_dir, batch_id)
            ids = self.first_receipts(spark, batch_id).select("message_id", F.unix_micros("first_received_at").alias("received_at"))
            self.seen.add(spark, ids, batch_id, span["lo"], span["hi"])
        finally:
            per_id.unpersist()

    def first_receipts(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The messages that a batch received first."""
        return read_batch(spark, self.receipts_dir, batch_id, RECEIPT_SCHEMA)

    def result(self, spark: SparkSession) -> DataFrame:
        """First receipts joined with their total deliveries."""
        receipts = read_batches(spark, self.receipts_dir, RECEIPT_SCHEMA).select(*RECEIPT_SCHEMA.fieldNames())
        deliveries = read_batches(spark, self.deliveries_dir, DELIVERY_SCHEMA).groupBy("message_id").agg(
            F.sum("deliveries").cast("bigint").alias("deliveries")
        )
        return receipts.join(deliveries, "message_id", "left")


__all__ = ["FirstReceiptProcessor", "MESSAGE_SCHEMA"]
