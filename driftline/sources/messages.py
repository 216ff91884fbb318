"""Message topics.

A topic is a folder of Parquet files holding message rows; a subscription is a
streaming query with its own checkpoint. Rows follow a declared schema, never
an inferred one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.functions.text import first_field_key, message_text
from driftline.sources.tables import table_path
from driftline.storage import hadoop_fs

# One delivery of a message to the subscriber.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)

# What a publisher writes to a topic folder.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    ]
)

KEYED_TOPIC = "keyed-readings"
PLAY_TOPIC = "play-events"
BULK_TOPIC = "bulk-feed"
SPARSE_TOPIC = "sparse-readings"
# Key of rows that a quiet publisher sends to show that time goes on.
HEARTBEAT_KEY = "__heartbeat__"


def read_messages(spark: SparkSession, data_dir: str, table: str = "messages") -> DataFrame:
    """Batch read of the message table with the declared schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, table))


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A stream reads folders; a single file is read as its folder with a name filter.

    The check goes through the Hadoop FileSystem, so it holds for any file
    system the cluster uses (a table may be one file or a folder of parts).
    """
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return folder, name
    return path, None


def read_message_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = MESSAGE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic folder (or a single Parquet file) as a stream with a declared schema."""
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def keyed_messages(messages: DataFrame, topic: str = KEYED_TOPIC) -> DataFrame:
    """Rows of the keyed topic with their decoded ``text`` and routing ``key``."""
    return (
        messages.where(F.col("topic") == topic)
        .withColumn("text", message_text("payload"))
        .withColumn("key", first_field_key("text"))
    )
