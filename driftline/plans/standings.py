"""A table of current standings per player, kept up to date from the stream of game events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.literals import empty_frame
from driftline.plans.streams import FILES_PER_BATCH, run_to_end, typed_play_events
from driftline.sinks.tables import create_table_if_missing, run_table, switch_tables
from driftline.sources.messages import PLAY_TOPIC, read_message_stream
from driftline.sources.tables import table_path
from driftline.storage import new_run_dir
from driftline.streaming.batches import BATCH_COL, latest_batch_before, read_batch, write_batch
from driftline.streaming.receipts import FirstReceiptProcessor

STANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("points", T.LongType()),
        T.StructField("level", T.LongType()),
        T.StructField("level_at", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
    ]
)


def merge_standings(standings: DataFrame, more: DataFrame) -> DataFrame:
    """Add up two tables of standings. A player's level is that of the latest event that has one, the highest at a tie."""
    level = F.max(F.when(F.col("level").isNotNull(), F.struct("level_at", "level")))
    rows = standings.unionByName(more).groupBy("player_id").agg(
        F.sum("events").alias("events"), F.sum("points").alias("points"), level.alias("latest"), F.max("last_seen").alias("last_seen")
    )
    return rows.select("player_id", "events", "points", "latest.level", "latest.level_at", "last_seen")


def player_standings(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Events, points, latest level and last event of each player, counting every message once.

    Each batch adds its events to the standings before it and writes them as
    a new version; the table then switches to that version, so readers always
    see a complete one. A batch that is repeated starts from the same version.
    """
    run = run_dir or new_run_dir(spark, "player_standings")
    table, versions = run_table("standings", run), f"{run}/versions"
    receipts = FirstReceiptProcessor(f"{run}/receipts", f"{run}/deliveries", f"{run}/seen")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        receipts(batch, batch_id)
        new = receipts.first_receipts(session, batch_id).withColumnRenamed("first_received_at", "received_at")
        events = typed_play_events(new, "publish_time").where("readable AND player_id IS NOT NULL")
        one_each = events.select(
            "player_id",
            F.lit(1).cast("long").alias("events"),
            "points",
            F.col("player_level").alias("level"),
            F.col("publish_time").alias("level_at"),
            F.col("publish_time").alias("last_seen"),
        )
        before = latest_batch_before(session, versions, batch_id)
        standings = empty_frame(session, STANDINGS_SCHEMA) if before is None else read_batch(session, versions, before, STANDINGS_SCHEMA)
        write_batch(merge_standings(standings, one_each), versions, batch_id)
        version = f"{versions}/{BATCH_COL}={batch_id}"
        create_table_if_missing(session, table, STANDINGS_SCHEMA, version)
        switch_tables(session, {table: version})

    messages = read_message_stream(spark, table_path(data_dir, "messages"), max_files_per_trigger=FILES_PER_BATCH)
    stream = messages.where(F.col("topic") == PLAY_TOPIC).writeStream.foreachBatch(update)
    run_to_end(stream.option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    create_table_if_missing(spark, table, STANDINGS_SCHEMA, f"{run}/none")
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table).drop("level_at")
